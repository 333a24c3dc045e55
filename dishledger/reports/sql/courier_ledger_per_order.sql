-- The ledger of February 2024, per order.
-- uses: ledger_months
SELECT * EXCLUDE (grain, month_start, tier, deliveries)
FROM ledger_months WHERE grain = 'order' AND month_start = DATE '2024-02-01'
