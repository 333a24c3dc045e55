-- The staged couriers after two runs, given that record ids rise with the time of the poll.
-- uses: stage_couriers
SELECT *, if(processed_ts > TIMESTAMP '2024-02-15', 2, 1) AS loaded_run FROM stage_couriers
