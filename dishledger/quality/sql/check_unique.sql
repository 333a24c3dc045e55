-- The keys that come more than once.
-- uses: latest_menu_entries, payment_lines, delivery_records
SELECT *, count(*) AS occurrences FROM (
    SELECT 'order_key', object_id, '' FROM order_docs
    UNION ALL SELECT 'menu_product', entry.id, '' FROM latest_menu_entries
    UNION ALL SELECT 'sale_line', order_id, product_id FROM payment_lines
    UNION ALL SELECT 'delivery_id', delivery_id, '' FROM delivery_records
    UNION ALL SELECT 'bonus_user', order_user_id, '' FROM bonus_users
) keys(rule_name, first_key, second_key)
WHERE first_key IS NOT NULL AND second_key IS NOT NULL
GROUP BY ALL
HAVING occurrences > 1
