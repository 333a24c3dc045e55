-- The cursor-driven staging loads, with the name of their mark and its value in a first run.
SELECT * FROM (VALUES
    ('bonus_system_events', 'bonus_outbox', 'last_loaded_id', -1::BIGINT, NULL::TIMESTAMP),
    ('bonus_system_ranks', 'bonus_ranks', 'last_loaded_id', -1, NULL),
    ('bonus_system_users', 'bonus_users', 'last_loaded_id', -1, NULL),
    ('order_system_users', 'user_docs', 'last_loaded_ts', NULL, TIMESTAMP '2022-01-01'),
    ('order_system_restaurants', 'restaurant_docs', 'last_loaded_ts', NULL, TIMESTAMP '2022-01-01'),
    ('order_system_orders', 'order_docs', 'last_loaded_ts', NULL, TIMESTAMP '2022-01-01'),
    ('courier_system_deliveries', 'delivery_feed', 'last_delivery_ts', NULL, TIMESTAMP '2023-12-01')
) loads(workflow_key, source_table, mark_name, first_id, first_ts)
