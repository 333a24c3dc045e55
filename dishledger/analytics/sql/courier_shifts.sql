-- Each courier's runs of deliveries at most two hours apart.
-- uses: current_deliveries
WITH paused AS (
    SELECT *, delivery_ts > lag(delivery_ts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) + INTERVAL 2 HOUR
        AS starts
    FROM current_deliveries WHERE courier_id IS NOT NULL
)
SELECT courier_id, min(delivery_ts) AS shift_start, max(delivery_ts) AS shift_end, count(*) AS deliveries,
    coalesce(sum(tip_sum) FILTER (tip_sum >= 0), 0)::DECIMAL(18, 2) AS tips,
        avg(rate) FILTER (rate BETWEEN 0 AND 5) AS rate_avg
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) AS shift FROM paused)
GROUP BY courier_id, shift
