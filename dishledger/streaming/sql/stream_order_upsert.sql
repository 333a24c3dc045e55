-- Each order's newest version and the time of its oldest.
SELECT object_id, update_ts, min(update_ts) OVER (PARTITION BY object_id) AS first_update_ts,
    order_date, final_status, user_ref.id AS user_id, restaurant_ref.id AS restaurant_id, cost
FROM order_docs
WHERE update_ts > TIMESTAMP '2022-01-01'
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) = 1
