-- The history of products.
-- uses: menu_entries, dim_restaurants
WITH observed AS (
    SELECT entry.id AS product_id, update_ts AS active_from, entry.name AS product_name, entry.price AS product_price,
        restaurant_id, r.active_from AS restaurant_active_from
    FROM menu_entries
    JOIN dim_restaurants r ON restaurant_id = object_id AND update_ts BETWEEN r.active_from AND r.active_to
    WHERE name IS NOT NULL AND entry.id IS NOT NULL AND entry.name IS NOT NULL AND entry.price >= 0
    QUALIFY row_number() OVER (PARTITION BY entry.id, update_ts ORDER BY object_id DESC, position DESC) = 1
), changed AS (
    SELECT * FROM observed
    QUALIFY (product_name, product_price, restaurant_id, restaurant_active_from) IS DISTINCT FROM
        lag((product_name, product_price, restaurant_id, restaurant_active_from))
            OVER (PARTITION BY product_id ORDER BY active_from)
)
SELECT product_id, active_from,
    coalesce(lead(active_from) OVER (PARTITION BY product_id ORDER BY active_from) - INTERVAL 1 MICROSECOND,
        TIMESTAMP '2099-12-31') AS active_to,
    product_name, product_price, restaurant_id, restaurant_active_from
FROM changed
