-- The outbox by half hour and event type.
-- uses: event_totals
SELECT time_bucket(INTERVAL 30 MINUTE, event_ts) AS window_start, event_type, count(*) AS event_count,
    count(*) FILTER (doc IS NULL) AS broken_count, sum(line_count)::BIGINT AS line_count,
    sum(cost)::DECIMAL(18, 2) AS cost_sum, max(id) AS last_id
FROM event_totals
GROUP BY ALL
