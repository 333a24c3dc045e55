-- The marks that a first staging run saves.
-- uses: staging_loads, feed_positions
SELECT workflow_key, max(id) AS last_loaded_id, max(ts) FILTER (mark_name = 'last_loaded_ts') AS last_loaded_ts,
    CASE WHEN mark_name = 'last_delivery_ts' THEN (SELECT max(delivery_ts) FROM dated_deliveries) END
        AS last_delivery_ts
FROM staging_loads JOIN feed_positions USING (source_table)
WHERE id > first_id OR ts > first_ts
GROUP BY workflow_key, mark_name
