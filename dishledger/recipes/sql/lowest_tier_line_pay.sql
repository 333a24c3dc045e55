-- The lowest tier's pay for each payment line.
-- uses: current_lines
SELECT order_key, product_id, greatest(product_cost * 0.05, 100)::DECIMAL(14, 2) AS pay,
    product_cost < 2000 AS is_minimum
FROM current_lines
