-- uses: monthly_summary, weekly_summary
SELECT report, period, count(*) AS row_count, count(DISTINCT article) AS articles,
    coalesce(sum(COLUMNS(['margin_plan', 'margin_forecast', 'revenue_plan', 'revenue_fact'])
        ::DECIMAL(28, 4)), 0)::DOUBLE
FROM (
    SELECT 'monthly' AS report, plan_month AS period, * FROM monthly_summary
    UNION ALL BY NAME
    SELECT 'weekly' AS report, week AS period, * FROM weekly_summary)
GROUP BY report, period
