-- Each order's last version up to the cut-off, or else its first version after it.
SELECT object_id, update_ts, order_date, final_status, update_ts > TIMESTAMP '2024-02-15' AS inserted
FROM order_docs
QUALIFY row_number() OVER (
    PARTITION BY object_id ORDER BY inserted, abs(epoch_us(update_ts) - epoch_us(TIMESTAMP '2024-02-15'))
) = 1
