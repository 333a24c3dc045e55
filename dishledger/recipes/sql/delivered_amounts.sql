-- Each delivery with the number and sum of its order's sales lines.
-- uses: dim_deliveries, fact_product_sales
SELECT delivery_id, courier_name, order_key, date_trunc('month', order_ts)::DATE AS month_start,
    count(total_sum) AS line_count, sum(total_sum)::DECIMAL(18, 2) AS amount
FROM dim_deliveries JOIN dim_couriers USING (courier_id) JOIN dim_orders USING (order_key)
LEFT JOIN fact_product_sales USING (order_key)
GROUP BY ALL
