-- The texts that are no JSON object, and the values that are there but unreadable.
-- uses: courier_documents, delivery_records, payment_lines
SELECT 'bonus_outbox' AS source_table, id::VARCHAR AS record_key, 0 AS element_no, '$' AS field_name
    FROM outbox_documents WHERE doc IS NULL
UNION ALL SELECT 'courier_feed', record_id::VARCHAR, 0, '$' FROM courier_documents WHERE doc IS NULL
UNION ALL SELECT 'delivery_feed', record_id::VARCHAR, 0, '$' FROM delivery_documents WHERE doc IS NULL
UNION ALL SELECT 'delivery_feed', record_id::VARCHAR, 0, name
    FROM (
        SELECT *, unnest(['delivery_ts', 'rate', 'tip_sum']) AS name,
            unnest([delivery_ts IS NULL, rate IS NULL, tip_sum IS NULL]) AS reads_null
        FROM delivery_records
    )
    WHERE reads_null AND json_extract_string(doc, name) IS NOT NULL
UNION ALL SELECT 'bonus_outbox', event_id::VARCHAR, line_no, name
    FROM payment_lines UNPIVOT INCLUDE NULLS (amount FOR name IN (quantity, price, product_cost, bonus_payment,
        bonus_grant))
    JOIN payment_elements USING (event_id, line_no)
    WHERE amount IS NULL AND json_extract_string(element, name) IS NOT NULL
