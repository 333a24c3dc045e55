-- The ledger of every month at both grains.
-- uses: paid_items
SELECT grain, month_start, tier, count(DISTINCT delivery_id) AS deliveries,
    courier_id, year(month_start)::INT AS settlement_year, month(month_start)::INT AS settlement_month, courier_name,
    count(DISTINCT order_key)::INT AS orders_count,
    try_cast(sum(amount) AS DECIMAL(14, 2)) AS orders_total_sum,
    (((200 * sum(rate) + count(*)) // (2 * count(*)))::INT * 0.01)::DECIMAL(3, 2) AS rate_avg,
    try_cast(sum(amount) * 0.25 AS DECIMAL(14, 2)) AS order_processing_fee,
    try_cast(sum(pay) AS DECIMAL(14, 2)) AS courier_order_sum,
    try_cast(sum(tip_sum) AS DECIMAL(14, 2)) AS courier_tips_sum,
    try_cast(sum(pay) + sum(tip_sum) * 0.95 AS DECIMAL(14, 2)) AS courier_reward_sum,
    orders_total_sum + courier_order_sum + courier_tips_sum + courier_reward_sum IS NOT NULL
        AND rate_avg >= 1 AS storable
FROM paid_items JOIN dim_couriers USING (courier_id)
GROUP BY grain, month_start, tier, courier_id, courier_name
