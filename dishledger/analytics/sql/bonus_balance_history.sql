-- Each user's running bonus balance.
-- uses: closed_orders, current_lines
SELECT *, (sum(granted - spent) OVER (PARTITION BY user_id ORDER BY order_date, order_key))::DECIMAL(18, 2) AS balance
FROM (
    SELECT order_key, user_id, order_date,
        sum(bonus_grant)::DECIMAL(18, 2) AS granted, sum(bonus_payment)::DECIMAL(18, 2) AS spent
    FROM closed_orders JOIN current_lines USING (order_key)
    WHERE user_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
