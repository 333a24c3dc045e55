-- The time dimension.
-- uses: staged_orders, staged_delivery_records
SELECT ts, year(ts)::SMALLINT AS year, month(ts)::SMALLINT AS month, day(ts)::SMALLINT AS day,
    strftime(ts, '%H:%M:%S.%f') AS time, ts::DATE AS date
FROM (SELECT order_ts AS ts FROM staged_orders UNION SELECT delivery_ts FROM staged_delivery_records)
WHERE year(ts) BETWEEN 2022 AND 2499
