-- Outbox events with their payload as `doc`, which is null unless the text is a JSON object.
SELECT *, CASE WHEN json_type(try_cast(event_value AS JSON)) = 'OBJECT' THEN try_cast(event_value AS JSON) END AS doc
FROM bonus_outbox
