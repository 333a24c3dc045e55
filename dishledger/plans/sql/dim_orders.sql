-- The order dimension.
-- uses: staged_orders, dim_users, open_restaurants
SELECT order_key, user_id, restaurant_id, restaurant_active_from, order_ts, order_status
FROM staged_orders JOIN dim_users USING (user_id) JOIN open_restaurants USING (restaurant_id)
WHERE order_status IS NOT NULL AND year(order_ts) BETWEEN 2022 AND 2499
