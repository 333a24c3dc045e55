-- Each event with the number of its payment elements and the sum of their readable costs.
-- uses: outbox_documents, payment_lines
SELECT e.*, coalesce(lines, 0) AS line_count, coalesce(l.cost, 0) AS cost
FROM outbox_documents e
LEFT JOIN (SELECT event_id AS id, count(*) AS lines, sum(product_cost) AS cost FROM payment_lines GROUP BY ALL) l
    USING (id)
