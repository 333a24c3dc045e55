-- The staged deliveries, as canonical JSON.
-- uses: staged_delivery_records
SELECT delivery_id AS object_id,
    regexp_replace(json_normalize(doc), '("(?:[^"\\]|\\.)*")|\.0\b', '\1', 'g') AS object_value, delivery_ts, record_id
FROM staged_delivery_records
