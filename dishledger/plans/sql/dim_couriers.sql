-- The courier dimension.
-- uses: courier_documents
SELECT courier_id, courier_name
FROM courier_documents
WHERE courier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY record_id DESC) = 1 AND courier_name IS NOT NULL
