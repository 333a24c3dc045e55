-- The storable settlement rows summed at four levels.
-- uses: settlement_report
SELECT ['restaurant_month', 'restaurant', 'month', 'all'][grouping(restaurant, month) + 1] AS total_level,
    coalesce(restaurant, '') AS restaurant_id, coalesce(month, '') AS settlement_month,
    count(*) AS report_rows, sum(orders_count)::BIGINT AS orders_count, sum(COLUMNS('_sum|_fee'))::DECIMAL(18, 2)
FROM (
    SELECT * EXCLUDE (restaurant_id), restaurant_id AS restaurant, strftime(settlement_date, '%Y-%m') AS month
    FROM settlement_report WHERE storable
)
GROUP BY CUBE (restaurant, month)
HAVING count(*) > 0
