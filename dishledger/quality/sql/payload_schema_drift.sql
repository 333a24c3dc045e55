-- The JSON fields of each feed by type, with their counts and first and last sightings.
-- uses: courier_documents, delivery_documents, payment_elements
WITH objects (source_table, prefix, doc, seen_ts) AS (
    SELECT 'bonus_outbox', '', doc, event_ts FROM outbox_documents
    UNION ALL SELECT 'bonus_outbox', 'product_payments[].', element, event_ts FROM payment_elements
    UNION ALL SELECT 'courier_feed', '', doc, fetched_ts FROM courier_documents
    UNION ALL SELECT 'delivery_feed', '', doc, fetched_ts FROM delivery_documents
)
SELECT source_table, prefix || name AS field_path,
    CASE json_type(doc, '/' || name)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
        ELSE lower(json_type(doc, '/' || name))
    END AS json_type,
    count(*) AS occurrences, min(seen_ts) AS first_seen_ts, max(seen_ts) AS last_seen_ts
FROM (SELECT *, unnest(json_keys(doc)) AS name FROM objects)
GROUP BY ALL
