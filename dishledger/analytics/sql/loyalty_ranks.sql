-- Each bonus account's spending and the rank that it earns.
-- uses: closed_orders, current_lines
WITH accounts AS (
    SELECT id AS account_id, order_user_id AS user_id, coalesce(sum(product_cost), 0)::DECIMAL(18, 2) AS spent
    FROM bonus_users LEFT JOIN (closed_orders o JOIN current_lines USING (order_key)) ON o.user_id = order_user_id
    GROUP BY ALL
)
SELECT accounts.*, id AS rank_id, name AS rank_name, bonus_percent,
    ((SELECT min(min_payment_threshold) FROM bonus_ranks WHERE min_payment_threshold > spent) - spent)::DECIMAL(19, 5)
        AS to_next_rank
FROM accounts LEFT JOIN bonus_ranks ON min_payment_threshold <= spent
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY min_payment_threshold DESC, id DESC) = 1
