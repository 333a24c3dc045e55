-- The two grains of the ledger side by side.
-- uses: ledger_months
SELECT courier_id, settlement_year, settlement_month, l.tier AS line_tier, o.tier AS order_tier,
    l.courier_reward_sum AS line_reward, o.courier_reward_sum AS order_reward,
    (line_reward - order_reward)::DECIMAL(14, 2) AS overpaid
FROM ledger_months l JOIN ledger_months o USING (courier_id, settlement_year, settlement_month)
WHERE l.grain = 'line' AND o.grain = 'order'
