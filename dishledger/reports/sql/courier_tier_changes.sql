-- Each courier's tier by month, against the month before.
-- uses: ledger_months
WITH months AS (
    SELECT *, settlement_year * 12 + settlement_month
        - row_number() OVER (PARTITION BY courier_id, tier ORDER BY month_start) AS streak
    FROM ledger_months WHERE grain = 'line'
)
SELECT m.courier_id, m.month_start, m.deliveries, m.rate_avg, m.tier, p.tier AS previous_tier,
    coalesce(['down', 'same', 'up'][sign(m.tier - p.tier) + 2], 'new') AS movement,
    (row_number() OVER (PARTITION BY m.courier_id, m.tier, m.streak ORDER BY m.month_start))::INT AS months_in_tier
FROM months m LEFT JOIN months p ON p.courier_id = m.courier_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
