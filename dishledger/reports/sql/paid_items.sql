-- Each delivery once per sales line and once per order, with its courier's tier at that grain and its pay.
-- uses: dim_deliveries, fact_product_sales, pay_scale
WITH amounts AS (
    SELECT 'line' AS grain, order_key, total_sum AS amount
        FROM dim_orders LEFT JOIN fact_product_sales USING (order_key)
    UNION ALL
    SELECT 'order', order_key, sum(total_sum)
        FROM dim_orders LEFT JOIN fact_product_sales USING (order_key) GROUP BY ALL
), items AS (
    SELECT *, date_trunc('month', order_ts)::DATE AS month_start,
        sum(rate) OVER courier_month AS rate_sum, count(*) OVER courier_month AS ratings
    FROM dim_deliveries JOIN dim_orders USING (order_key) JOIN amounts USING (order_key)
    WINDOW courier_month AS (PARTITION BY grain, courier_id, date_trunc('month', order_ts))
)
SELECT items.*, tier, amount * share < minimum AS is_raised,
    CASE WHEN amount IS NOT NULL THEN greatest(amount * share, minimum) END AS pay
FROM items JOIN pay_scale ON rate_sum >= from_rating * ratings AND rate_sum < below_rating * ratings
