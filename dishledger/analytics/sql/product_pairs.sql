-- The pairs of products that share at least three orders.
-- uses: current_lines
WITH baskets AS (
    SELECT order_key, product_id, count(*) OVER (PARTITION BY product_id) AS baskets FROM current_lines
        WHERE quantity > 0
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.baskets AS orders_a, b.baskets AS orders_b,
    count(*) * (SELECT count(DISTINCT order_key) FROM baskets) / (a.baskets * b.baskets) AS lift
FROM baskets a JOIN baskets b ON a.order_key = b.order_key AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
