-- The fees on each month's delivered orders, each counted once, and the ledger's order pay.
-- uses: ledger_months
WITH charges AS (
    SELECT month_start, sum(amount) AS charged
    FROM (SELECT DISTINCT month_start, order_key, amount FROM paid_items WHERE grain = 'order') GROUP BY ALL
)
SELECT settlement_year, settlement_month, (coalesce(any_value(charged), 0) * 0.25)::DECIMAL(18, 2) AS fees,
    coalesce(sum(courier_order_sum), 0)::DECIMAL(18, 2) AS order_pay, (fees - order_pay)::DECIMAL(18, 2) AS remainder
FROM ledger_months JOIN charges USING (month_start) WHERE grain = 'line' GROUP BY settlement_year, settlement_month
