-- The stored rows and the cursor of each feed after a first run.
-- uses: staging_loads, feed_positions, courier_documents
SELECT l.source_table, count(DISTINCT row_key) AS staged_rows, max(id) AS cursor_id,
    date_trunc('second', max(ts)) AS cursor_ts
FROM staging_loads l
LEFT JOIN feed_positions p ON p.source_table = l.source_table AND (id > first_id OR ts > first_ts)
GROUP BY ALL
UNION ALL SELECT 'courier_feed', count(DISTINCT courier_id), NULL, NULL FROM courier_documents
