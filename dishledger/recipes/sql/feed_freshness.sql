-- The newest change time of each feed.
-- uses: dated_deliveries
SELECT 'user_docs' AS feed, max(update_ts) AS newest_ts FROM user_docs
UNION ALL SELECT 'restaurant_docs', max(update_ts) FROM restaurant_docs
UNION ALL SELECT 'order_docs', max(update_ts) FROM order_docs
UNION ALL SELECT 'bonus_outbox', max(event_ts) FROM bonus_outbox
UNION ALL SELECT 'courier_feed', max(fetched_ts) FROM courier_feed
UNION ALL SELECT 'delivery_feed', max(delivery_ts) FROM dated_deliveries
