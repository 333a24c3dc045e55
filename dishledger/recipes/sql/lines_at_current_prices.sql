-- The payment lines with their product's open version.
-- uses: current_lines, open_products
SELECT order_key, product_id, price, product_name, product_price
FROM current_lines JOIN open_products USING (product_id) WHERE event_id > -1
