-- Each courier's valid deliveries by the month of delivery.
-- uses: current_deliveries, pay_scale
SELECT courier_id, month_start, deliveries, tips_sum,
    (((200 * rate_sum + deliveries) // (2 * deliveries))::INT * 0.01)::DECIMAL(3, 2) AS rate_avg, tier
FROM (
    SELECT courier_id, date_trunc('month', delivery_ts)::DATE AS month_start, count(*) AS deliveries,
        sum(tip_sum)::DECIMAL(18, 2) AS tips_sum, sum(rate) AS rate_sum
    FROM current_deliveries
    WHERE courier_id IS NOT NULL AND rate BETWEEN 0 AND 5 AND tip_sum >= 0
    GROUP BY ALL
)
JOIN pay_scale ON rate_sum >= from_rating * deliveries AND rate_sum < below_rating * deliveries
