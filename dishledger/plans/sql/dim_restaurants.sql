-- The history of restaurant names.
SELECT object_id AS restaurant_id, update_ts AS active_from,
    coalesce(lead(update_ts) OVER (PARTITION BY object_id ORDER BY update_ts) - INTERVAL 1 MICROSECOND,
        TIMESTAMP '2099-12-31') AS active_to,
    name AS restaurant_name
FROM (
    SELECT * FROM (SELECT DISTINCT object_id, update_ts, name FROM restaurant_docs)
    WHERE update_ts > TIMESTAMP '2022-01-01' AND name IS NOT NULL
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY object_id ORDER BY update_ts)
)
