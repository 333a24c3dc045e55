-- Every order version as canonical JSON. Amounts are written as text and then unquoted, to keep their cents.
SELECT object_id,
    regexp_replace(json_object(
        'cost', cost::VARCHAR, 'final_status', final_status, 'note', note, 'object_id', object_id,
        'order_date', strftime(order_date, '%Y-%m-%d %H:%M:%S'),
        'order_items', [
            CASE WHEN e IS NOT NULL THEN {'id': e.id, 'name': e.name, 'price': e.price::VARCHAR,
                'quantity': e.quantity} END
            FOR e IN order_items
        ],
        'restaurant_ref', restaurant_ref, 'update_ts', strftime(update_ts, '%Y-%m-%d %H:%M:%S'), 'user_ref', user_ref
    )::VARCHAR, '([{,]"(?:cost|price)":)"([-.\d]+)"', '\1\2', 'g') AS object_value,
    update_ts
FROM order_docs
