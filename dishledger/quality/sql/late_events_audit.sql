-- The events that are no newer than one with a smaller id.
-- uses: event_totals
SELECT id, event_type, event_ts,
    max(event_ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_ts,
    epoch_us(high_water_ts) - epoch_us(event_ts) AS lag_micros,
    line_count::INT AS line_count, cost::DECIMAL(18, 2) AS cost_at_risk
FROM event_totals
QUALIFY event_ts <= high_water_ts
