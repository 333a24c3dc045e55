-- The bonus accounts past the saved id.
SELECT id, order_user_id FROM bonus_users
WHERE id > (
    SELECT coalesce(max(try_cast(workflow_settings ->> 'last_loaded_id' AS BIGINT)), -1)
    FROM saved_cursors WHERE workflow_key = 'bonus_system_users'
)
