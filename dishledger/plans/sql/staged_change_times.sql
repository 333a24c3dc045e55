-- The change time of every staged row, by the model job that reads it.
-- uses: latest_users, latest_restaurants, staged_orders, stage_bonus_events, stage_couriers, staged_delivery_records
SELECT 'users' AS workflow_key, update_ts AS ts FROM latest_users WHERE update_ts > TIMESTAMP '2022-01-01'
UNION ALL SELECT unnest(['restaurants', 'products']), update_ts FROM latest_restaurants
    WHERE update_ts > TIMESTAMP '2022-01-01'
UNION ALL SELECT 'orders', update_ts FROM staged_orders
UNION ALL SELECT 'fct_product_sales', event_ts FROM stage_bonus_events
UNION ALL SELECT 'couriers', processed_ts FROM stage_couriers
UNION ALL SELECT 'deliveries', delivery_ts FROM staged_delivery_records
