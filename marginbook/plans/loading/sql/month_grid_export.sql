-- uses: subjects
SELECT article, measure, nullif(subject, '') AS subject,
    (sum(amount) FILTER (plan_month = 1))::DOUBLE AS m01,
    (sum(amount) FILTER (plan_month = 2))::DOUBLE AS m02,
    (sum(amount) FILTER (plan_month = 3))::DOUBLE AS m03,
    (sum(amount) FILTER (plan_month = 4))::DOUBLE AS m04,
    (sum(amount) FILTER (plan_month = 5))::DOUBLE AS m05,
    (sum(amount) FILTER (plan_month = 6))::DOUBLE AS m06,
    (sum(amount) FILTER (plan_month = 7))::DOUBLE AS m07,
    (sum(amount) FILTER (plan_month = 8))::DOUBLE AS m08,
    (sum(amount) FILTER (plan_month = 9))::DOUBLE AS m09,
    (sum(amount) FILTER (plan_month = 10))::DOUBLE AS m10,
    (sum(amount) FILTER (plan_month = 11))::DOUBLE AS m11,
    (sum(amount) FILTER (plan_month = 12))::DOUBLE AS m12,
    sum(amount)::DOUBLE AS year_total
FROM (
    SELECT article, plan_month,
        unnest(['margin_plan', 'margin_forecast', 'revenue_plan', 'revenue_fact']) AS measure,
        unnest([margin_plan, margin_forecast, revenue_plan, revenue_fact]) AS amount
    FROM sales_plan WHERE plan_year = 2025 AND plan_month BETWEEN 1 AND 12 AND article <> '')
LEFT JOIN subjects USING (article)
GROUP BY ALL
