-- The latest version of each order.
SELECT *, object_id AS order_key, user_ref.id AS user_id, restaurant_ref.id AS restaurant_id
FROM order_docs
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) = 1
