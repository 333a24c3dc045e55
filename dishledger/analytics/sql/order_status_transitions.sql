-- The counts and durations of status changes per restaurant.
WITH stays AS (
    SELECT * FROM (
        SELECT DISTINCT object_id, update_ts, upper(final_status) AS status, restaurant_ref.id AS restaurant_id
        FROM order_docs WHERE final_status IS NOT NULL
    )
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY object_id ORDER BY update_ts)
), steps AS (
    SELECT restaurant_id, lag(status) OVER by_order AS from_status, status AS to_status,
        (epoch_us(update_ts) - epoch_us(lag(update_ts) OVER by_order)) / 1e6 AS seconds
    FROM stays WINDOW by_order AS (PARTITION BY object_id ORDER BY update_ts)
)
SELECT restaurant_id, from_status, to_status, count(*) AS transitions, avg(seconds) AS mean_seconds,
    max(seconds) AS max_seconds
FROM steps WHERE restaurant_id IS NOT NULL AND from_status IS NOT NULL
GROUP BY ALL
