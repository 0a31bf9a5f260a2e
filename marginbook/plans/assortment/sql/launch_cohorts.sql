-- uses: day_rows
WITH months AS (
    SELECT article, date_trunc('month', plan_date)::DATE AS month,
        sum(revenue_fact) AS earned, sum(margin_forecast) AS margin
    FROM day_rows WHERE plan_date < DATE '2025-10-01' GROUP BY ALL
), lives AS (
    SELECT article, cohort, unnest(range(date_diff('month', cohort, DATE '2025-10-01')))::INT AS age
    FROM (SELECT article, min(month) AS cohort FROM months WHERE earned > 0 GROUP BY article)
)
SELECT cohort, age, count(*) AS cohort_size, count(*) FILTER (earned > 0) AS selling,
    coalesce(sum(earned), 0)::DOUBLE AS revenue_fact,
    coalesce(sum(margin), 0)::DOUBLE AS margin_forecast,
    (sum(sum(margin)) OVER (PARTITION BY cohort ORDER BY age))::DOUBLE / cohort_size
        AS margin_per_launch
FROM lives LEFT JOIN months ON months.article = lives.article AND month = cohort + to_months(age)
GROUP BY cohort, age
