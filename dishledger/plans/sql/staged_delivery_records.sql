-- The last record of each delivery among those dated after the first cursor.
-- uses: dated_deliveries
SELECT * FROM dated_deliveries
WHERE delivery_ts >= TIMESTAMP '2023-12-01 00:00:01'
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY record_id DESC) = 1
