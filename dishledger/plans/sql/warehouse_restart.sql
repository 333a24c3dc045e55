-- Row counts and money sums of an undisturbed pass.
-- uses: stage_bonus_events, settlement_report, courier_ledger
SELECT table_name, row_count, amount_sum::DECIMAL(24, 2) AS amount_sum FROM (
    SELECT 'stage_bonus_events', count(*), NULL FROM stage_bonus_events
    UNION ALL SELECT 'dim_restaurants', count(*), NULL FROM dim_restaurants
    UNION ALL SELECT 'dim_products', count(*), sum(product_price) FROM dim_products
    UNION ALL SELECT 'dim_orders', count(*), NULL FROM dim_orders
    UNION ALL SELECT 'dim_deliveries', count(*), sum(tip_sum) FROM dim_deliveries
    UNION ALL SELECT 'fact_product_sales', count(*), sum(total_sum) FROM fact_product_sales
    UNION ALL SELECT 'settlement_report', count(*), sum(restaurant_reward_sum) FROM settlement_report WHERE storable
    UNION ALL SELECT 'courier_ledger', count(*), sum(courier_reward_sum) FROM courier_ledger WHERE storable
) totals(table_name, row_count, amount_sum)
