-- The last valid line of each order and product.
-- uses: valid_lines
SELECT * FROM valid_lines
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY event_id DESC, line_no DESC) = 1
