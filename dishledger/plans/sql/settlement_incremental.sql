-- The stored settlement after both runs.
-- uses: sales_by_run
WITH stored_orders AS (
    SELECT * FROM orders_by_run JOIN two_runs ON loaded_run <= run
    QUALIFY loaded_run = max(loaded_run) OVER (PARTITION BY run, order_key)
), stored_sales AS (
    SELECT s.*, run FROM sales_by_run s JOIN two_runs ON loaded_run <= run
    QUALIFY loaded_run = max(loaded_run) OVER (PARTITION BY run, order_key, product_id, product_active_from)
), refreshed AS (
    SELECT o.restaurant_id, order_ts::DATE AS settlement_date, restaurant_name,
        count(DISTINCT order_key)::INT AS orders_count,
        try_cast(sum(count * product_price::DECIMAL(38, 2)) AS DECIMAL(14, 2)) AS orders_total_sum,
        try_cast(sum(bonus_payment) AS DECIMAL(14, 2)) AS orders_bonus_payment_sum,
        try_cast(sum(bonus_grant) AS DECIMAL(14, 2)) AS orders_bonus_granted_sum,
        try_cast(sum(total_sum) * 0.25 AS DECIMAL(14, 2)) AS order_processing_fee,
        try_cast(sum(total_sum) * 0.75 - sum(bonus_payment) AS DECIMAL(14, 2)) AS restaurant_reward_sum,
        run AS refreshed_run
    FROM stored_sales s JOIN stored_orders o USING (run, order_key)
    JOIN dim_products p ON p.product_id = s.product_id AND p.active_from = product_active_from
        AND p.active_to >= seen_until
    JOIN dim_restaurants r
        ON r.restaurant_id = o.restaurant_id AND r.active_from = o.restaurant_active_from AND r.active_to >= seen_until
    WHERE upper(order_status) = 'CLOSED'
    GROUP BY ALL
)
SELECT * FROM refreshed
WHERE COLUMNS('_sum|_fee') >= 0
QUALIFY refreshed_run = max(refreshed_run) OVER (PARTITION BY restaurant_id, settlement_date)
