-- Courier records with their payload as `doc`, which is null unless the text is a JSON object.
SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc,
    doc ->> '_id' AS courier_id, doc ->> 'name' AS courier_name
FROM courier_feed
