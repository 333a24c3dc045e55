-- The sales lines that each of the two runs upserts.
-- uses: valid_lines, orders_by_run, open_products
WITH first_events AS (
    SELECT * FROM bonus_outbox
    WHERE id > -1 AND coalesce(id < (SELECT min(id) FROM bonus_outbox WHERE event_ts > TIMESTAMP '2024-02-15'), true)
), first_winners AS (
    SELECT * FROM valid_lines WHERE event_id IN (SELECT id FROM first_events)
    QUALIFY row_number() OVER (PARTITION BY order_key, product_id ORDER BY event_id DESC, line_no DESC) = 1
), first_matched AS (
    SELECT w.*, active_from AS product_active_from, 1 AS loaded_run
    FROM first_winners w JOIN dim_products USING (product_id)
    WHERE TIMESTAMP '2024-02-15' BETWEEN active_from AND active_to
        AND order_key IN (SELECT order_key FROM orders_by_run WHERE loaded_run = 1)
), second_winners AS (
    SELECT * FROM (
        SELECT * FROM valid_lines
            WHERE event_id > -1 AND coalesce(event_ts > (SELECT max(event_ts) FROM first_events), true)
        UNION ALL SELECT * FROM first_winners ANTI JOIN first_matched USING (event_id, line_no)
    )
    QUALIFY row_number() OVER (PARTITION BY order_key, product_id ORDER BY event_id DESC, line_no DESC) = 1
), second_matched AS (
    SELECT w.*, product_active_from, 2 AS loaded_run
    FROM second_winners w JOIN open_products USING (product_id)
    WHERE order_key IN (SELECT order_key FROM orders_by_run)
)
SELECT order_key, product_id, product_active_from, quantity AS count, price, product_cost AS total_sum,
    bonus_payment, bonus_grant, loaded_run
FROM (FROM first_matched UNION ALL FROM second_matched)
