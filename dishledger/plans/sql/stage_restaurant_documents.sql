-- The staged restaurants, as canonical JSON.
-- uses: restaurant_json
SELECT * FROM restaurant_json WHERE update_ts > TIMESTAMP '2022-01-01'
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) = 1
