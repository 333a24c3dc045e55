-- The user dimension.
-- uses: latest_users
SELECT object_id AS user_id, name AS user_name, login AS user_login
FROM latest_users
WHERE update_ts > TIMESTAMP '2022-01-01' AND name IS NOT NULL AND login IS NOT NULL
