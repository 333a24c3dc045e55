-- The bonus accounts of known users.
-- uses: dim_users
SELECT id AS account_id, user_id, md5(length(user_id) || ':' || user_id) AS user_sk, user_name
FROM bonus_users JOIN dim_users ON user_id = order_user_id
