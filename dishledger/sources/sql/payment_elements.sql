-- The elements of each event's payment array, as JSON.
-- uses: outbox_documents
SELECT id AS event_id, event_ts, order_id, unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS line_no
FROM (SELECT *, doc ->> 'order_id' AS order_id, json_extract(doc, '$.product_payments[*]') AS elements
    FROM outbox_documents)
