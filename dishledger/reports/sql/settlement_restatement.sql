-- The days before the cut-off whose reward differs from what was known then.
-- uses: two_runs, valid_lines
WITH seen_orders AS (
    SELECT run, object_id AS order_key, restaurant_ref.id AS restaurant_id, order_date::DATE AS settlement_date
    FROM order_docs JOIN two_runs ON update_ts <= seen_until
    QUALIFY row_number() OVER (PARTITION BY run, object_id ORDER BY update_ts DESC) = 1
        AND upper(final_status) = 'CLOSED'
), seen_lines AS (
    SELECT run, order_key, product_cost * 0.75 - bonus_payment AS reward
    FROM valid_lines JOIN two_runs ON event_ts <= seen_until
    QUALIFY row_number() OVER (PARTITION BY run, order_key, product_id ORDER BY event_id DESC, line_no DESC) = 1
)
SELECT restaurant_id, settlement_date,
    coalesce(sum(reward) FILTER (run = 1), 0)::DECIMAL(18, 2) AS old_reward,
    coalesce(sum(reward) FILTER (run = 2), 0)::DECIMAL(18, 2) AS new_reward,
    (new_reward - old_reward)::DECIMAL(18, 2) AS adjustment
FROM seen_orders JOIN seen_lines USING (run, order_key)
WHERE restaurant_id IS NOT NULL AND settlement_date < DATE '2024-02-15'
GROUP BY restaurant_id, settlement_date
HAVING adjustment != 0
