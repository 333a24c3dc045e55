-- The open version of each product.
-- uses: dim_products
SELECT product_id, product_name, product_price, active_from AS product_active_from
FROM dim_products WHERE active_to = TIMESTAMP '2099-12-31'
