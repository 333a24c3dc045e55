-- The readable delivery records as typed columns.
-- uses: delivery_documents
SELECT *, doc ->> 'delivery_id' AS delivery_id, doc ->> 'order_id' AS order_key,
    doc ->> 'courier_id' AS courier_id, doc ->> 'address' AS address,
    try_cast(regexp_extract(doc ->> 'delivery_ts', '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
        AS TIMESTAMP)
        AS delivery_ts,
    try_cast(regexp_extract(doc ->> 'rate', '^-?(0|[1-9]\d*)$') AS SMALLINT) AS rate,
    try_cast(regexp_extract(doc ->> 'tip_sum', '^-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?$') AS DECIMAL(14, 2)) AS tip_sum,
    try_cast(regexp_extract(doc ->> '$.route.distance_m', '^-?(0|[1-9]\d*)$') AS INT) AS distance_m
FROM delivery_documents
WHERE doc IS NOT NULL
