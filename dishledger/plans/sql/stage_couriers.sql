-- Each courier's last content, stamped with the poll in which it last changed.
-- uses: courier_contents
SELECT courier_id AS object_id, arg_max(content, record_id) AS object_value,
    arg_max(fetched_ts, record_id) AS processed_ts
FROM courier_contents
WHERE content IS DISTINCT FROM previous_content
GROUP BY ALL
