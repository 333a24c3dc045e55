-- Each delivery as a JSON object.
-- uses: current_deliveries
SELECT delivery_id, json_object('courier_id', courier_id, 'delivery_id', delivery_id,
    'delivery_ts', strftime(delivery_ts, '%Y-%m-%d %H:%M:%S'), 'rate', rate)::VARCHAR AS receipt
FROM current_deliveries
