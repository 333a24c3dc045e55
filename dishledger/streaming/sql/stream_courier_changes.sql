-- The courier records that are new or differ from the one before.
-- uses: courier_contents
SELECT record_id, courier_id, fetched_ts AS processed_ts, if(previous_content IS NULL, 'new', 'changed') AS change_type,
    courier_name, previous_name
FROM courier_contents
WHERE content IS DISTINCT FROM previous_content
