-- Daily turnover at the prices of the time, at open prices, and as charged.
-- uses: fact_product_sales
WITH prices AS (
    SELECT *, active_from = min(active_from) OVER (PARTITION BY product_id) AS is_first FROM dim_products
), names AS (
    SELECT *, active_from = min(active_from) OVER (PARTITION BY restaurant_id) AS is_first FROM dim_restaurants
), days AS (
    SELECT o.restaurant_id, order_ts::DATE AS settlement_date, max(order_ts) AS last_ts,
        count(DISTINCT order_key)::INT AS orders_count,
        sum(count * p.product_price)::DECIMAL(18, 2) AS total_at_order_prices,
        sum(count * open_products.product_price)::DECIMAL(18, 2) AS total_at_open_prices,
        sum(total_sum)::DECIMAL(18, 2) AS total_charged
    FROM fact_product_sales f JOIN dim_orders o USING (order_key) JOIN open_products USING (product_id)
    JOIN prices p ON p.product_id = f.product_id AND (is_first OR order_ts >= active_from) AND order_ts <= active_to
    WHERE upper(order_status) = 'CLOSED'
    GROUP BY ALL
)
SELECT restaurant_id, settlement_date, restaurant_name, orders_count, total_at_order_prices, total_at_open_prices,
    total_charged
FROM days JOIN names USING (restaurant_id)
WHERE (is_first OR last_ts >= active_from) AND last_ts <= active_to
