-- The staged rows past each model job's saved cursor.
-- uses: staged_change_times
SELECT j.workflow_key, old_cursor, count(ts) AS pending_rows, min(ts) AS first_pending_ts,
    coalesce(max(ts), old_cursor) AS new_cursor
FROM (
    SELECT workflow_key, try_cast(workflow_settings ->> mark_name AS TIMESTAMP) AS old_cursor
    FROM (VALUES
        ('users', 'last_update_ts'), ('restaurants', 'last_update_ts'), ('products', 'last_update_ts'),
        ('orders', 'last_update_ts'), ('fct_product_sales', 'last_update_ts'),
        ('couriers', 'last_processed_ts'), ('deliveries', 'last_delivery_ts')
    ) jobs(workflow_key, mark_name)
    LEFT JOIN saved_cursors USING (workflow_key)
) j
LEFT JOIN staged_change_times s ON s.workflow_key = j.workflow_key AND (old_cursor IS NULL OR ts > old_cursor)
GROUP BY j.workflow_key, old_cursor
