-- The storable ledger rows of every month.
-- uses: ledger_months
SELECT * EXCLUDE (grain, month_start, tier, deliveries, storable) FROM ledger_months WHERE grain = 'line' AND storable
