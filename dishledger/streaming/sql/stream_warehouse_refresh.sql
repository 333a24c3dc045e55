-- The payouts of one pass over everything, with the ledger of each month that ended before the last order change.
-- uses: warehouse_refresh, ledger_months
SELECT * FROM warehouse_refresh WHERE report = 'settlement'
UNION ALL
SELECT 'ledger', courier_id, month_start, courier_name, orders_count, orders_total_sum, order_processing_fee,
    courier_reward_sum
FROM ledger_months
WHERE grain = 'line' AND storable AND month_start < (SELECT date_trunc('month', max(update_ts)) FROM order_docs)
