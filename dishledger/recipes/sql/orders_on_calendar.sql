-- The orders with their calendar fields.
-- uses: dim_orders, dim_timestamps
SELECT order_key, year, month, day, time, date FROM dim_orders JOIN dim_timestamps ON ts = order_ts
