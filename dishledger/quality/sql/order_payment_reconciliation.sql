-- The disagreements between orders, payments and deliveries.
-- uses: latest_orders, current_lines, current_deliveries
WITH sides AS (
    SELECT order_key, object_id IS NOT NULL AS known, coalesce(upper(final_status) = 'CLOSED', false) AS closed,
        cost AS order_cost, paid_sum, coalesce(deliveries, 0) AS delivery_count
    FROM latest_orders
    FULL JOIN (SELECT order_key, sum(product_cost)::DECIMAL(18, 2) AS paid_sum FROM current_lines GROUP BY ALL)
        USING (order_key)
    FULL JOIN (SELECT order_key, count(*) AS deliveries FROM current_deliveries GROUP BY ALL) USING (order_key)
    WHERE order_key IS NOT NULL
)
SELECT order_key,
    unnest(list_distinct([
        CASE WHEN NOT known THEN 'unknown_order' END,
        CASE WHEN closed AND paid_sum IS NULL THEN 'unpaid' END,
        CASE WHEN closed AND delivery_count = 0 THEN 'undelivered' END,
        CASE WHEN known AND NOT closed AND paid_sum IS NOT NULL THEN 'paid_not_closed' END,
        CASE WHEN order_cost != paid_sum THEN 'amount_differs' END,
        CASE WHEN delivery_count > 1 THEN 'many_deliveries' END
    ])) AS issue,
    order_cost, paid_sum, delivery_count
FROM sides
