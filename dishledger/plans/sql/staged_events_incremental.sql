-- The staged outbox after two runs.
-- uses: stage_bonus_events
SELECT *, if(id >= (SELECT min(id) FROM bonus_outbox WHERE event_ts > TIMESTAMP '2024-02-15'), 2, 1) AS loaded_run
FROM stage_bonus_events
