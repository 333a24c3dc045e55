-- The latest version of each user.
SELECT * FROM user_docs QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) = 1
