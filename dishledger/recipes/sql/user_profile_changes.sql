-- The user versions that change a name or login.
SELECT object_id AS user_id, update_ts, lag(name) OVER by_user AS old_name, name, lag(login) OVER by_user AS old_login,
    login
FROM (SELECT DISTINCT * FROM user_docs)
WINDOW by_user AS (PARTITION BY object_id ORDER BY update_ts)
QUALIFY row_number() OVER by_user > 1 AND (name IS DISTINCT FROM old_name OR login IS DISTINCT FROM old_login)
