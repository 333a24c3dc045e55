-- Every restaurant version as canonical JSON. Prices are written as text and then unquoted, to keep their cents.
SELECT object_id,
    regexp_replace(json_object(
        'menu', [
            CASE WHEN e IS NOT NULL THEN {'category': e.category, 'id': e.id, 'name': e.name,
                'price': e.price::VARCHAR} END
            FOR e IN menu
        ],
        'name', name, 'object_id', object_id, 'update_ts', strftime(update_ts, '%Y-%m-%d %H:%M:%S')
    )::VARCHAR, ',"price":"([-.\d]+)"', ',"price":\1', 'g') AS object_value,
    update_ts
FROM restaurant_docs
