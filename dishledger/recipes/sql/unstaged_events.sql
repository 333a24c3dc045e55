-- The outbox rows past the saved id.
SELECT id, event_ts, event_type, event_value FROM bonus_outbox
WHERE id > (
    SELECT coalesce(max(try_cast(workflow_settings ->> 'last_loaded_id' AS BIGINT)), -1)
    FROM saved_cursors WHERE workflow_key = 'bonus_system_events'
)
