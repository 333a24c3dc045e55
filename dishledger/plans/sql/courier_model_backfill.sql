-- The rows of each model table without and with the courier service.
-- uses: model_refresh
SELECT table_name,
    CASE
        WHEN table_name IN ('dim_couriers', 'dim_deliveries') THEN 0
        WHEN table_name = 'dim_timestamps'
            THEN (SELECT count(DISTINCT order_ts) FROM staged_orders WHERE year(order_ts) BETWEEN 2022 AND 2499)
        ELSE row_count
    END AS rows_before,
    row_count AS rows_after
FROM model_refresh
