-- Every payment line's fate, totalled by the day of its event.
-- uses: payment_lines, valid_lines, current_lines, settlement_report
SELECT l.event_ts::DATE AS event_day,
    CASE WHEN v.event_id IS NULL THEN 'invalid' WHEN c.event_id IS NULL THEN 'replaced'
        WHEN o.order_key IS NULL OR p.product_id IS NULL THEN 'unmatched'
        WHEN upper(order_status) != 'CLOSED' THEN 'not_closed' WHEN NOT storable THEN 'not_storable'
        ELSE 'settled' END AS fate,
    count(*) AS line_count, coalesce(sum(l.product_cost), 0)::DECIMAL(24, 2) AS cost_sum,
    coalesce(sum(l.bonus_payment), 0)::DECIMAL(24, 2) AS bonus_payment_sum
FROM payment_lines l
LEFT JOIN valid_lines v ON v.event_id = l.event_id AND v.line_no = l.line_no
LEFT JOIN current_lines c ON c.event_id = l.event_id AND c.line_no = l.line_no
LEFT JOIN dim_orders o ON o.order_key = l.order_id
LEFT JOIN open_products p ON p.product_id = l.product_id
LEFT JOIN settlement_report s ON s.restaurant_id = o.restaurant_id AND settlement_date = order_ts::DATE
WHERE l.event_id > -1
GROUP BY ALL
