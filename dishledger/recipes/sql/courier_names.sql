-- The id and name in every courier record.
-- uses: courier_documents
SELECT record_id, doc IS NOT NULL AS is_readable, courier_id, courier_name FROM courier_documents
