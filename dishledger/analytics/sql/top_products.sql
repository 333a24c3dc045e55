-- The five products with the most revenue per restaurant and month.
-- uses: closed_orders, current_lines
SELECT restaurant_id, month_start,
    (row_number() OVER (PARTITION BY restaurant_id, month_start ORDER BY revenue DESC, product_id))::INT
        AS product_rank,
    product_id, revenue, units, orders_count,
    (sum(revenue) OVER (PARTITION BY restaurant_id, month_start))::DECIMAL(18, 2) AS month_revenue
FROM (
    SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month_start, product_id,
        sum(product_cost)::DECIMAL(18, 2) AS revenue, sum(quantity)::BIGINT AS units, count(*) AS orders_count
    FROM current_lines JOIN closed_orders USING (order_key)
    WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY product_rank <= 5
