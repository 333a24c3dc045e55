-- The staged users after two runs.
-- uses: stage_user_documents
SELECT *, if(update_ts > TIMESTAMP '2024-02-15', 2, 1) AS loaded_run FROM stage_user_documents
