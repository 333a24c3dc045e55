-- Each courier's mean rating over all time, and its tier.
-- uses: current_deliveries, pay_scale
SELECT courier_id, (((200 * rate_sum + ratings) // (2 * ratings))::INT * 0.01)::DECIMAL(3, 2) AS rate_avg, tier
FROM (
    SELECT courier_id, sum(rate) AS rate_sum, count(*) AS ratings FROM current_deliveries
    WHERE courier_id IS NOT NULL AND rate BETWEEN 0 AND 5 GROUP BY ALL
)
JOIN pay_scale ON rate_sum >= from_rating * ratings AND rate_sum < below_rating * ratings
