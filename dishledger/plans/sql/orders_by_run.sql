-- The orders that each of the two runs upserts.
-- uses: two_runs, dim_restaurants
WITH loaded_users AS (
    SELECT object_id AS user_id, run
    FROM user_docs JOIN two_runs ON update_ts > TIMESTAMP '2022-01-01' AND update_ts <= seen_until
    QUALIFY row_number() OVER (PARTITION BY run, object_id ORDER BY update_ts DESC) = 1
        AND name IS NOT NULL AND login IS NOT NULL
), staged AS (
    SELECT object_id AS order_key, user_ref.id AS user_id, restaurant_ref.id AS restaurant_id,
        date_trunc('second', order_date) AS order_ts, final_status AS order_status, update_ts, run, seen_until
    FROM order_docs JOIN two_runs ON update_ts > TIMESTAMP '2022-01-01' AND update_ts <= seen_until
    QUALIFY row_number() OVER (PARTITION BY run, object_id ORDER BY update_ts DESC) = 1
)
SELECT order_key, user_id, s.restaurant_id, active_from AS restaurant_active_from, order_ts, order_status,
    run AS loaded_run
FROM staged s
JOIN dim_restaurants r ON r.restaurant_id = s.restaurant_id AND seen_until BETWEEN active_from AND active_to
WHERE order_status IS NOT NULL AND year(order_ts) BETWEEN 2022 AND 2499
    AND EXISTS (FROM loaded_users u WHERE u.user_id = s.user_id AND u.run <= s.run)
QUALIFY row_number() OVER (PARTITION BY order_key, update_ts ORDER BY run) = 1
