-- The sales fact with all its dimensions.
-- uses: fact_product_sales
SELECT order_key, product_id, order_ts, order_ts::DATE AS order_day, order_status, user_id, user_name,
    restaurant_id, restaurant_name, product_name, product_price, count, price, total_sum, bonus_payment, bonus_grant
FROM fact_product_sales JOIN dim_orders USING (order_key) JOIN dim_users USING (user_id)
JOIN open_restaurants USING (restaurant_id) JOIN open_products USING (product_id)
