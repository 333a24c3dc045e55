-- The daily settlement of each restaurant, and whether each row can be stored.
-- uses: fact_product_sales
SELECT restaurant_id, order_ts::DATE AS settlement_date, restaurant_name,
    count(DISTINCT order_key)::INT AS orders_count,
    try_cast(sum(count * product_price::DECIMAL(38, 2)) AS DECIMAL(14, 2)) AS orders_total_sum,
    try_cast(sum(bonus_payment) AS DECIMAL(14, 2)) AS orders_bonus_payment_sum,
    try_cast(sum(bonus_grant) AS DECIMAL(14, 2)) AS orders_bonus_granted_sum,
    try_cast(sum(total_sum) * 0.25 AS DECIMAL(14, 2)) AS order_processing_fee,
    try_cast(sum(total_sum) * 0.75 - sum(bonus_payment) AS DECIMAL(14, 2)) AS restaurant_reward_sum,
    coalesce(orders_total_sum >= 0 AND orders_bonus_payment_sum >= 0 AND orders_bonus_granted_sum >= 0
        AND order_processing_fee >= 0 AND restaurant_reward_sum >= 0, false) AS storable
FROM fact_product_sales
JOIN dim_orders USING (order_key) JOIN open_restaurants USING (restaurant_id) JOIN open_products USING (product_id)
WHERE upper(order_status) = 'CLOSED'
GROUP BY restaurant_id, settlement_date, restaurant_name
