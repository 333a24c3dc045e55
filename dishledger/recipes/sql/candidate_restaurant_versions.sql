-- Every loadable restaurant document as an open history row.
SELECT object_id AS restaurant_id, name AS restaurant_name, update_ts AS active_from,
    TIMESTAMP '2099-12-31' AS active_to
FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01'
