-- Settling only the changed days stores the same amounts as settling all history again.
-- uses: settlement_incremental
SELECT * EXCLUDE (refreshed_run) FROM settlement_incremental
