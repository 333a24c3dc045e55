-- Monthly cohorts and their later activity.
-- uses: closed_orders
WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM closed_orders WHERE user_id IS NOT NULL AND year(order_date) BETWEEN 2022 AND 2499
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS month_offset,
    count(DISTINCT user_id) AS active_users, count(*) AS orders_count,
        coalesce(sum(cost), 0)::DECIMAL(18, 2) AS revenue,
    cohort_users, active_users / cohort_users AS retention
FROM placed JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM placed GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_users
