-- The ledger of February 2024 by delivery.
-- uses: paid_items
SELECT delivery_id, courier_id, order_key, count(amount)::INT AS line_count, tier,
    (count(*) FILTER (is_raised))::INT AS floored_lines,
    sum(pay)::DECIMAL(18, 4) AS order_pay, sum(tip_sum * 0.95)::DECIMAL(18, 4) AS tip_pay
FROM paid_items WHERE grain = 'line' AND month_start = DATE '2024-02-01'
GROUP BY ALL
