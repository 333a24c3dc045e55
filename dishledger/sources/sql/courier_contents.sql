-- The courier records that have an id, each with its canonical text and that of the courier's record before.
-- uses: courier_documents
SELECT *, lag(content) OVER by_courier AS previous_content, lag(courier_name) OVER by_courier AS previous_name
FROM (
    SELECT *, regexp_replace(json_normalize(doc), '("(?:[^"\\]|\\.)*")|\.0\b', '\1', 'g') AS content
    FROM courier_documents
    WHERE courier_id IS NOT NULL
)
WINDOW by_courier AS (PARTITION BY courier_id ORDER BY record_id)
