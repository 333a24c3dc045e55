-- The differences between consecutive menus.
-- uses: menu_entries
WITH versions AS (
    SELECT *, lead(update_ts) OVER (PARTITION BY object_id ORDER BY update_ts) AS next_ts
    FROM (SELECT DISTINCT object_id, update_ts FROM restaurant_docs WHERE menu IS NOT NULL)
), offers AS (
    SELECT object_id AS restaurant_id, update_ts, next_ts, entry.id AS product_id, entry.name AS name,
        entry.price AS price
    FROM menu_entries JOIN versions USING (object_id, update_ts)
    WHERE entry.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, update_ts, entry.id ORDER BY position DESC) = 1
)
SELECT restaurant_id, changed_ts, product_id,
    CASE WHEN o.update_ts IS NULL THEN 'added' WHEN n.update_ts IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    o.name AS old_name, n.name AS new_name, o.price AS old_price, n.price AS new_price
FROM (SELECT *, next_ts AS changed_ts FROM offers WHERE next_ts IS NOT NULL) o
FULL JOIN (SELECT *, update_ts AS changed_ts FROM offers) n USING (restaurant_id, changed_ts, product_id)
WHERE change_type != 'changed' OR o.name IS DISTINCT FROM n.name OR o.price IS DISTINCT FROM n.price
