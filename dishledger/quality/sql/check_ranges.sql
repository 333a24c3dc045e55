-- The readable values outside their accepted range.
-- uses: latest_orders, latest_menu_entries, delivery_records, payment_lines
SELECT source_table, record_key, element_no, field_name, bad_value::DECIMAL(14, 2) AS bad_value FROM (
    SELECT 'order_docs', object_id, 0, 'order_date', year(order_date) FROM latest_orders
        WHERE year(order_date) NOT BETWEEN 2022 AND 2499
    UNION ALL SELECT 'delivery_feed', record_id::VARCHAR, 0, 'delivery_ts', year(delivery_ts) FROM delivery_records
        WHERE year(delivery_ts) NOT BETWEEN 2022 AND 2499
    UNION ALL SELECT 'delivery_feed', record_id::VARCHAR, 0, 'rate', rate FROM delivery_records
        WHERE rate NOT BETWEEN 0 AND 5
    UNION ALL SELECT 'delivery_feed', record_id::VARCHAR, 0, 'tip_sum', tip_sum FROM delivery_records WHERE tip_sum < 0
    UNION ALL SELECT 'restaurant_docs', object_id, position, 'menu.price', entry.price FROM latest_menu_entries
        WHERE entry.price < 0
    UNION ALL SELECT 'bonus_outbox', event_id::VARCHAR, line_no, name, amount
        FROM payment_lines UNPIVOT (amount FOR name IN (quantity, price, product_cost, bonus_payment, bonus_grant))
        WHERE amount < 0
) found(source_table, record_key, element_no, field_name, bad_value)
