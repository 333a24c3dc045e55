-- The payment lines with both ids and five readable numbers that are not negative.
-- uses: payment_lines
SELECT *, order_id AS order_key
FROM payment_lines
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity >= 0 AND price >= 0 AND product_cost >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0
