-- The groups of users that shared logins and addresses connect.
-- uses: latest_users, latest_orders, current_deliveries
WITH RECURSIVE traits AS (
    SELECT object_id AS user_id, 'login ' || nullif(lower(trim(login, ' ')), '') AS trait FROM latest_users
    UNION
    SELECT user_id, 'address ' || nullif(lower(trim(address, ' ')), '')
    FROM current_deliveries JOIN latest_orders USING (order_key)
    WHERE user_id IN (SELECT object_id FROM user_docs)
), smallest (user_id, group_id) USING KEY (user_id) AS (
    SELECT object_id, object_id FROM latest_users
    UNION ALL
    SELECT t.user_id, min(offered)
    FROM (SELECT trait, min(group_id) AS offered FROM smallest JOIN traits USING (user_id) GROUP BY ALL)
    JOIN traits t USING (trait) JOIN recurring.smallest known ON known.user_id = t.user_id AND offered < known.group_id
    GROUP BY ALL
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest
