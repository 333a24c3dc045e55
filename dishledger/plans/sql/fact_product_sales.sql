-- The sales fact.
-- uses: current_lines, dim_orders, open_products
SELECT order_key, product_id, product_active_from, quantity AS count, price, product_cost AS total_sum,
    bonus_payment, bonus_grant
FROM current_lines JOIN dim_orders USING (order_key) JOIN open_products USING (product_id)
WHERE event_id > -1
