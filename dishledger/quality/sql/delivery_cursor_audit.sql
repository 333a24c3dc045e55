-- The delivery records that lie behind the cursor of their poll.
-- uses: dated_deliveries
SELECT record_id, delivery_id, delivery_ts,
    greatest(date_trunc('second', max(delivery_ts) OVER earlier_polls), TIMESTAMP '2023-12-01') AS cursor_ts,
    CASE
        WHEN lag(record_id) OVER by_delivery IS NULL THEN 'new'
        WHEN [rate, tip_sum] IS DISTINCT FROM lag([rate, tip_sum]) OVER by_delivery THEN 'correction'
        ELSE 'repeat'
    END AS loss_kind
FROM dated_deliveries
WINDOW by_delivery AS (PARTITION BY delivery_id ORDER BY record_id),
    earlier_polls AS (ORDER BY fetched_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY delivery_ts < cursor_ts + INTERVAL 1 SECOND
