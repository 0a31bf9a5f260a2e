-- uses: year_rows, subjects
WITH totals AS (
    SELECT if(grouping(subject) = 1, 'all', 'subject') AS scope, subject, period,
        count(DISTINCT article) AS articles,
        sum(margin_plan)::DOUBLE AS margin_plan, sum(margin_forecast)::DOUBLE AS margin_forecast,
        sum(revenue_plan)::DOUBLE AS revenue_plan,
        sum(revenue_forecast)::DOUBLE AS revenue_forecast,
        sum(revenue_fact)::DOUBLE AS revenue_fact, sum(ads_fact)::DOUBLE AS ads_fact
    FROM (
        SELECT *, unnest(
            [printf('2025-%02d', plan_month), '2025-Q' || (plan_month + 2) // 3, '2025']) AS period
        FROM year_rows LEFT JOIN subjects USING (article))
    GROUP BY period, ROLLUP (subject)
)
SELECT *,
    if(margin_plan > 0, margin_forecast / margin_plan, 0) AS percent_fact,
    if(revenue_forecast > 0, margin_forecast / revenue_forecast, 0) AS margin_rate_forecast,
    if(revenue_forecast > 0, ads_fact / revenue_forecast, 0) AS drr_fact,
    margin_rate_forecast + drr_fact AS margin_before_drr_fact
FROM totals
