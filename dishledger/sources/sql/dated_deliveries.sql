-- The delivery records with an id and a readable time.
-- uses: delivery_records
SELECT * FROM delivery_records WHERE delivery_id IS NOT NULL AND delivery_ts IS NOT NULL
