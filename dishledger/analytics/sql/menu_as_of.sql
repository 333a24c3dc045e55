-- The price lists at the start of four months.
-- uses: dim_products
SELECT as_of_ts, product_id, p.restaurant_id, restaurant_name, product_name, product_price,
    coalesce((
        SELECT list_contains([e.id FOR e IN menu], product_id) FROM restaurant_docs
        WHERE object_id = p.restaurant_id AND update_ts <= as_of_ts ORDER BY update_ts DESC LIMIT 1
    ), false) AS on_menu
FROM generate_series(TIMESTAMP '2023-12-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH) instants(as_of_ts)
JOIN dim_products p ON as_of_ts BETWEEN p.active_from AND p.active_to
JOIN dim_restaurants r ON r.restaurant_id = p.restaurant_id AND as_of_ts BETWEEN r.active_from AND r.active_to
