-- Each delivery time as sent, as read, and to the second.
-- uses: delivery_records
SELECT record_id, doc ->> 'delivery_ts' AS as_sent, delivery_ts,
    strftime(delivery_ts, '%Y-%m-%d %H:%M:%S') AS to_the_second
FROM delivery_records
