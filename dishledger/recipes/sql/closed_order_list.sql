-- The closed orders.
-- uses: closed_orders
SELECT order_key, final_status AS order_status, order_date, cost FROM closed_orders
