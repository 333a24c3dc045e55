-- Every user version as canonical JSON.
SELECT object_id,
    json_object('login', login, 'name', name, 'object_id', object_id,
        'update_ts', strftime(update_ts, '%Y-%m-%d %H:%M:%S'))::VARCHAR AS object_value,
    update_ts
FROM user_docs
