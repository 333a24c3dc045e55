-- Each product's raw lines and distinct orders.
-- uses: payment_lines
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM payment_lines WHERE product_id IS NOT NULL GROUP BY ALL
