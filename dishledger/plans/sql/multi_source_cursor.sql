-- The instants past the two marks of the time dimension's saved cursor.
-- uses: staged_orders, staged_delivery_records
WITH marks AS (
    SELECT max(try_cast(workflow_settings ->> 'last_update_ts' AS TIMESTAMP)) AS order_mark,
        max(try_cast(workflow_settings ->> 'last_delivery_ts' AS TIMESTAMP)) AS delivery_mark
    FROM saved_cursors WHERE workflow_key = 'timestamps'
)
SELECT ts, count(*) FILTER (is_order) AS order_rows, count(*) FILTER (NOT is_order) AS delivery_rows
FROM (
    SELECT order_ts AS ts, true AS is_order FROM staged_orders
    WHERE coalesce(update_ts > (SELECT order_mark FROM marks), true)
    UNION ALL
    SELECT delivery_ts, false FROM staged_delivery_records
    WHERE delivery_ts > coalesce((SELECT delivery_mark FROM marks), TIMESTAMP '2023-11-30')
)
WHERE ts IS NOT NULL
GROUP BY ALL
