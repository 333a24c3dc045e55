-- The staged orders after two runs.
-- uses: stage_order_documents
SELECT *, if(update_ts > TIMESTAMP '2024-02-15', 2, 1) AS loaded_run FROM stage_order_documents
