-- Each event's canonical text, and the events that share it.
-- uses: outbox_documents
SELECT id, regexp_replace(json_normalize(doc), '("(?:[^"\\]|\\.)*")|\.0\b', '\1', 'g') AS canonical_text,
    CASE WHEN doc IS NOT NULL THEN min(id) OVER (PARTITION BY canonical_text) END AS first_equal_id,
    CASE WHEN doc IS NOT NULL THEN count(*) OVER (PARTITION BY canonical_text) END AS equal_events
FROM outbox_documents
