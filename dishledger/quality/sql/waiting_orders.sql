-- The orders that arrived before their user or restaurant was ready.
WITH arrivals AS (
    SELECT object_id AS order_key, update_ts AS arrived_ts,
        (SELECT coalesce(min(update_ts), 'infinity') FROM user_docs p WHERE p.object_id = o.user_ref.id
            AND p.update_ts > TIMESTAMP '2022-01-01' AND name IS NOT NULL AND login IS NOT NULL) AS user_ts,
        (SELECT coalesce(min(update_ts), 'infinity') FROM restaurant_docs p WHERE p.object_id = o.restaurant_ref.id
            AND p.update_ts > TIMESTAMP '2022-01-01' AND name IS NOT NULL) AS restaurant_ts
    FROM (FROM order_docs QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts) = 1) o
    WHERE user_ref.id IS NOT NULL AND restaurant_ref.id IS NOT NULL
)
SELECT order_key, arrived_ts,
    CASE WHEN user_ts <= arrived_ts THEN 'restaurant' WHEN restaurant_ts <= arrived_ts THEN 'user' ELSE 'both' END
        AS waits_for,
    nullif(greatest(user_ts, restaurant_ts), 'infinity') AS ready_ts,
    (epoch_us(ready_ts) - epoch_us(arrived_ts)) // 1000000 AS wait_seconds
FROM arrivals
WHERE greatest(user_ts, restaurant_ts) > arrived_ts
