-- The required fields that are null or absent.
-- uses: latest_users, latest_menu_entries, latest_orders, courier_documents, delivery_documents, payment_elements
WITH objects (source_table, record_key, element_no, doc, required) AS (
    SELECT 'user_docs', object_id, 0, json_object('name', name, 'login', login), ['name', 'login'] FROM latest_users
    UNION ALL SELECT 'restaurant_docs', object_id, 0, json_object('name', name), ['name'] FROM latest_restaurants
    UNION ALL SELECT 'restaurant_docs', object_id, position, json_object('menu', entry),
        ['menu.id', 'menu.name', 'menu.price']
        FROM latest_menu_entries
    UNION ALL SELECT 'order_docs', object_id, 0, to_json(o),
        ['order_date', 'final_status', 'user_ref.id', 'restaurant_ref.id']
        FROM latest_orders o
    UNION ALL SELECT 'courier_feed', record_id::VARCHAR, 0, doc, ['_id', 'name'] FROM courier_documents
        WHERE doc IS NOT NULL
    UNION ALL SELECT 'delivery_feed', record_id::VARCHAR, 0, doc,
        ['delivery_id', 'order_id', 'courier_id', 'address', 'delivery_ts', 'rate', 'tip_sum']
        FROM delivery_documents WHERE doc IS NOT NULL
    UNION ALL SELECT DISTINCT 'bonus_outbox', event_id::VARCHAR, 0, json_object('order_id', order_id), ['order_id']
        FROM payment_elements
    UNION ALL SELECT 'bonus_outbox', event_id::VARCHAR, line_no, element,
        ['product_id', 'quantity', 'price', 'product_cost', 'bonus_payment', 'bonus_grant']
        FROM payment_elements
)
SELECT source_table, record_key, element_no, field_name
FROM (SELECT *, unnest(required) AS field_name FROM objects)
WHERE json_extract_string(doc, '$.' || field_name) IS NULL
