-- The model's orders of February 2024.
-- uses: dim_orders
SELECT order_key, restaurant_id, order_ts, order_status FROM dim_orders
WHERE order_ts::DATE BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
