-- What each load takes from its saved cursor on, and where it ends.
-- uses: staging_loads, feed_positions
SELECT workflow_key, count(row_key) AS rows_read, count(DISTINCT row_key) AS keys_upserted,
    coalesce(max(id), any_value(start_id)) AS cursor_id,
    date_trunc('second', coalesce(max(ts), any_value(start_ts))) AS cursor_ts
FROM (
    SELECT workflow_key, source_table,
        coalesce(try_cast(workflow_settings ->> mark_name AS BIGINT), first_id) AS start_id,
        coalesce(try_cast(workflow_settings ->> mark_name AS TIMESTAMP), first_ts) AS start_ts
    FROM staging_loads LEFT JOIN saved_cursors USING (workflow_key)
) l
LEFT JOIN feed_positions p ON p.source_table = l.source_table AND (id > start_id OR ts > start_ts)
GROUP BY ALL
