-- The menu entries of every distinct restaurant version.
SELECT object_id, update_ts, name, unnest(menu) AS entry, generate_subscripts(menu, 1)::INT AS position
FROM (SELECT DISTINCT * FROM restaurant_docs)
