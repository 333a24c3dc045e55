-- The calendar fields of every event.
SELECT id, year(event_ts)::SMALLINT AS year, month(event_ts)::SMALLINT AS month, day(event_ts)::SMALLINT AS day,
    strftime(event_ts, '%H:%M:%S.%f') AS time, event_ts::DATE AS date
FROM bonus_outbox
