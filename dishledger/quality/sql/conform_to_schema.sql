-- The readable deliveries in their declared types, with defaults for omitted measures.
-- uses: delivery_records
SELECT record_id, delivery_id, order_key AS order_id, courier_id, delivery_ts,
    if(json_exists(doc, 'rate'), r.rate, 0::SMALLINT) AS rate,
    if(json_exists(doc, 'tip_sum'), r.tip_sum, 0::DECIMAL(14, 2)) AS tip_sum,
    distance_m,
    (list_count(json_extract_string(doc, ['$.delivery_ts', '$.rate', '$.tip_sum', '$.route.distance_m']))
        - list_count([delivery_ts::VARCHAR, r.rate::VARCHAR, r.tip_sum::VARCHAR, distance_m::VARCHAR]))::INT
            AS failed_casts,
    2 - json_exists(doc, 'rate')::INT - json_exists(doc, 'tip_sum')::INT AS defaults_used
FROM delivery_records r
