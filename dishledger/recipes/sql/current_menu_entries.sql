-- Each restaurant's latest menu as rows.
-- uses: latest_menu_entries
SELECT object_id AS restaurant_id, position AS menu_position,
    entry.id AS product_id, entry.name AS product_name, entry.price AS product_price
FROM latest_menu_entries
