-- Each restaurant's monthly fees less the courier pay for its orders.
-- uses: paid_items
WITH fees AS (
    SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS month_start,
        sum(total_sum) FILTER (upper(order_status) = 'CLOSED') * 0.25 AS fee
    FROM dim_orders LEFT JOIN fact_product_sales USING (order_key)
    GROUP BY ALL
), costs AS (
    SELECT restaurant_id, month_start, sum(pay) AS pay FROM paid_items WHERE grain = 'line' GROUP BY ALL
)
SELECT restaurant_id, month_start, coalesce(fee, 0)::DECIMAL(18, 2) AS fee_income,
    coalesce(pay, 0)::DECIMAL(18, 2) AS courier_cost, (fee_income - courier_cost)::DECIMAL(18, 2) AS margin
FROM fees LEFT JOIN costs USING (restaurant_id, month_start)
