-- The staged orders as typed columns.
-- uses: latest_orders
SELECT order_key, user_id, restaurant_id, date_trunc('second', order_date) AS order_ts, final_status AS order_status,
    update_ts
FROM latest_orders
WHERE update_ts > TIMESTAMP '2022-01-01'
