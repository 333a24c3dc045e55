-- The ledger of February 2024, per sales line.
-- uses: ledger_months
SELECT * EXCLUDE (grain, month_start, tier, deliveries)
FROM ledger_months WHERE grain = 'line' AND month_start = DATE '2024-02-01'
