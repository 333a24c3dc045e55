-- Both stored reports in one shape.
-- uses: settlement_report, courier_ledger
SELECT 'settlement' AS report, restaurant_id AS payee_id, settlement_date AS period_start,
    restaurant_name AS payee_name,
    orders_count, orders_total_sum, order_processing_fee, restaurant_reward_sum AS reward_sum
FROM settlement_report WHERE storable
UNION ALL
SELECT 'ledger', courier_id, DATE '2024-02-01', courier_name, orders_count, orders_total_sum, order_processing_fee,
    courier_reward_sum
FROM courier_ledger WHERE storable
