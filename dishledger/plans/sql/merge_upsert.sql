-- The users after the changes past the cut-off are upserted, with what happened to each.
-- uses: latest_users
SELECT object_id, final.update_ts, final.name, final.login,
    CASE
        WHEN stored.update_ts IS NULL THEN 'inserted'
        WHEN stored.update_ts = final.update_ts THEN 'untouched'
        WHEN stored.name IS DISTINCT FROM final.name OR stored.login IS DISTINCT FROM final.login THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM latest_users final
LEFT JOIN (
    SELECT * FROM user_docs WHERE update_ts <= TIMESTAMP '2024-02-15'
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) = 1
) stored USING (object_id)
