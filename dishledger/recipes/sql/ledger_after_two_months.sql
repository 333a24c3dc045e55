-- The storable ledger rows of January and February 2024.
-- uses: reports_refresh
SELECT * FROM reports_refresh WHERE settlement_year = 2024 AND settlement_month <= 2
