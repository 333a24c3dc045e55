-- Each order that was ever closed, with its deliveries within the hour.
-- uses: dated_deliveries
SELECT object_id AS order_key, order_date, count(DISTINCT delivery_id) AS matched_deliveries,
    min(delivery_ts) AS first_delivery_ts, count(delivery_id) = 0 AS overdue
FROM order_docs
LEFT JOIN dated_deliveries d ON d.order_key = object_id AND delivery_ts BETWEEN order_date
    AND order_date + INTERVAL 60 MINUTE
WHERE upper(final_status) = 'CLOSED' AND order_date IS NOT NULL
GROUP BY ALL
