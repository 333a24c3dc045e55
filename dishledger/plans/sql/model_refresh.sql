-- The rows and the marks of each model table after a first run.
-- uses: staged_change_times, dim_timestamps, dim_deliveries, fact_product_sales
WITH counts (table_name, input, second_input, row_count) AS (
    SELECT 'dim_users', 'users', NULL, count(*) FROM dim_users
    UNION ALL SELECT 'dim_couriers', 'couriers', NULL, count(*) FROM dim_couriers
    UNION ALL SELECT 'dim_restaurants', 'restaurants', NULL, count(*) FROM dim_restaurants
    UNION ALL SELECT 'dim_products', 'products', NULL, count(*) FROM dim_products
    UNION ALL SELECT 'dim_timestamps', 'orders', 'deliveries', count(*) FROM dim_timestamps
    UNION ALL SELECT 'dim_orders', 'orders', NULL, count(*) FROM dim_orders
    UNION ALL SELECT 'dim_deliveries', 'deliveries', NULL, count(*) FROM dim_deliveries
    UNION ALL SELECT 'fact_product_sales', 'fct_product_sales', NULL, count(*) FROM fact_product_sales
)
SELECT table_name, row_count,
    (SELECT max(ts) FROM staged_change_times WHERE workflow_key = input) AS cursor_ts,
    (SELECT max(ts) FROM staged_change_times WHERE workflow_key = second_input) AS second_cursor_ts
FROM counts
