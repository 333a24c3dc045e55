-- The document versions past their collection's saved time.
-- uses: staging_loads, user_json, restaurant_json, order_json
SELECT source_table AS feed, object_id, update_ts, object_value AS document
FROM (
    SELECT 'user_docs' AS source_table, * FROM user_json
    UNION ALL SELECT 'restaurant_docs', * FROM restaurant_json
    UNION ALL SELECT 'order_docs', * FROM order_json
) JOIN staging_loads USING (source_table) LEFT JOIN saved_cursors USING (workflow_key)
WHERE update_ts > coalesce(try_cast(workflow_settings ->> mark_name AS TIMESTAMP), first_ts)
