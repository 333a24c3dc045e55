-- The next poll's start and the month's bounds for each dated record.
-- uses: dated_deliveries
SELECT record_id, date_trunc('second', delivery_ts) + INTERVAL 1 SECOND AS resume_from,
    date_trunc('month', delivery_ts)::TIMESTAMP AS month_from,
    month_from + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND AS month_to
FROM dated_deliveries
