-- The open product versions.
-- uses: dim_products
SELECT product_id, product_name, product_price, restaurant_id, active_from
FROM dim_products WHERE active_to = TIMESTAMP '2099-12-31'
