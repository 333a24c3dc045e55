-- Each courier's monthly order pay, and that of the top tier.
-- uses: paid_items
SELECT courier_id, month_start, tier, try_cast(sum(pay) AS DECIMAL(14, 2)) AS order_pay,
    try_cast(sum(greatest(amount * 0.10, 200)) FILTER (amount IS NOT NULL) AS DECIMAL(14, 2)) AS top_tier_pay
FROM paid_items WHERE grain = 'line' GROUP BY ALL
