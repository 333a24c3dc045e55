-- Units and revenue per product and day of payment.
-- uses: current_lines
SELECT product_id, event_ts::DATE AS paid_on, sum(quantity)::BIGINT AS units,
    sum(product_cost)::DECIMAL(18, 2) AS revenue,
    sum(product_cost - bonus_payment)::DECIMAL(18, 2) AS in_money
FROM current_lines GROUP BY ALL
