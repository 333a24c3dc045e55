-- The charged amounts of each restaurant day.
-- uses: closed_orders, current_lines
SELECT restaurant_id, order_date::DATE AS settlement_date, count(DISTINCT order_key) AS orders_count,
    sum(product_cost)::DECIMAL(18, 2) AS charged_sum, sum(bonus_payment)::DECIMAL(18, 2) AS bonus_payment_sum,
    (sum(product_cost) * 0.25)::DECIMAL(18, 2) AS order_processing_fee,
    (sum(product_cost) * 0.75 - sum(bonus_payment))::DECIMAL(18, 2) AS restaurant_reward_sum
FROM closed_orders JOIN current_lines USING (order_key)
WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
