-- Each paid order's fee and reward, and what rounding adds.
-- uses: current_lines
SELECT order_key, try_cast(sum(product_cost) * 0.25 AS DECIMAL(14, 2)) AS fee,
    try_cast(sum(product_cost) * 0.75 - sum(bonus_payment) AS DECIMAL(14, 2)) AS reward,
    (fee + reward + sum(bonus_payment) - sum(product_cost))::DECIMAL(14, 2) AS rounding_gain
FROM current_lines GROUP BY order_key
