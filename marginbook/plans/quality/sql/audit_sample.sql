-- uses: day_rows, subjects
SELECT article, plan_date, subject, month(plan_date)::INT AS month, earned::DOUBLE AS revenue_fact,
    count(*) OVER stratum AS stratum_size, greatest(stratum_size / 20, 1) AS weight
FROM (SELECT article, plan_date, sum(revenue_fact) AS earned FROM day_rows GROUP BY ALL)
LEFT JOIN subjects USING (article)
WHERE year(plan_date) = 2025 AND earned <> 0
WINDOW stratum AS (PARTITION BY subject, month(plan_date))
QUALIFY row_number() OVER (stratum ORDER BY sha256(article || '|' || plan_date)) <= 20
