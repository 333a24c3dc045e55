-- The ids without a parent, and how many current rows hold each.
-- uses: latest_orders, current_lines, current_deliveries, menu_entries, courier_documents
SELECT *, count(*) AS child_rows FROM (
    SELECT 'order_user', user_id FROM latest_orders ANTI JOIN user_docs p ON p.object_id = user_id
    UNION ALL SELECT 'order_restaurant', restaurant_id FROM latest_orders
        ANTI JOIN restaurant_docs p ON p.object_id = restaurant_id
    UNION ALL SELECT 'sale_order', order_key FROM current_lines ANTI JOIN order_docs ON object_id = order_key
    UNION ALL SELECT 'sale_product', product_id FROM current_lines ANTI JOIN menu_entries ON entry.id = product_id
    UNION ALL SELECT 'delivery_order', order_key FROM current_deliveries ANTI JOIN order_docs ON object_id = order_key
    UNION ALL SELECT 'delivery_courier', courier_id FROM current_deliveries
        ANTI JOIN courier_documents USING (courier_id)
    UNION ALL SELECT 'account_user', order_user_id FROM bonus_users ANTI JOIN user_docs ON object_id = order_user_id
) orphans(rule_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
