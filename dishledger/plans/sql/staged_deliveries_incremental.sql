-- The staged deliveries after two runs.
-- uses: dated_deliveries
WITH first_run AS (
    SELECT *, 1 AS loaded_run FROM dated_deliveries
    WHERE fetched_ts <= TIMESTAMP '2024-02-15' AND delivery_ts >= TIMESTAMP '2023-12-01 00:00:01'
), second_run AS (
    SELECT *, 2 FROM dated_deliveries
    WHERE date_trunc('second', delivery_ts) > (SELECT coalesce(max(delivery_ts), TIMESTAMP '2023-12-01') FROM first_run)
)
SELECT delivery_id AS object_id,
    regexp_replace(json_normalize(doc), '("(?:[^"\\]|\\.)*")|\.0\b', '\1', 'g') AS object_value,
    delivery_ts, record_id, loaded_run
FROM (FROM first_run UNION ALL FROM second_run)
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY loaded_run DESC, record_id DESC) = 1
