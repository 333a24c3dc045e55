-- The line that has the last word on each order and product.
-- uses: current_lines
SELECT order_key, product_id, event_id, line_no, product_cost FROM current_lines
