-- Every row that a cursor-driven staging load could take, with its key and its id or time.
-- uses: dated_deliveries
SELECT 'bonus_outbox' AS source_table, id::VARCHAR AS row_key, id, NULL::TIMESTAMP AS ts FROM bonus_outbox
UNION ALL SELECT 'bonus_ranks', id::VARCHAR, id, NULL FROM bonus_ranks
UNION ALL SELECT 'bonus_users', id::VARCHAR, id, NULL FROM bonus_users
UNION ALL SELECT 'user_docs', object_id, NULL, update_ts FROM user_docs
UNION ALL SELECT 'restaurant_docs', object_id, NULL, update_ts FROM restaurant_docs
UNION ALL SELECT 'order_docs', object_id, NULL, update_ts FROM order_docs
UNION ALL SELECT 'delivery_feed', delivery_id, NULL, date_trunc('second', delivery_ts) FROM dated_deliveries
