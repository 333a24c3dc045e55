-- The last dated record of each delivery.
-- uses: dated_deliveries
SELECT * FROM dated_deliveries QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY record_id DESC) = 1
