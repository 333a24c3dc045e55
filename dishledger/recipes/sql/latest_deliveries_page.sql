-- The fifty newest deliveries.
-- uses: current_deliveries
SELECT delivery_id, delivery_ts, order_key, courier_id FROM current_deliveries
ORDER BY delivery_ts DESC, delivery_id DESC LIMIT 50
