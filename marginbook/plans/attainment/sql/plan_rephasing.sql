-- uses: day_rows, subjects
WITH days AS (
    SELECT article, plan_date, subject,
        sum(COLUMNS(['revenue_plan', 'revenue_fact', 'margin_plan']))::DECIMAL(28, 4)
    FROM day_rows LEFT JOIN subjects USING (article) WHERE year(plan_date) = 2025 GROUP BY 1, 2, 3
), targets AS (
    SELECT *, (revenue_plan * 10000)::HUGEINT AS weight,
        (100 * round(greatest(0, sum(revenue_plan - if(plan_date < '2025-10-16', revenue_fact, 0))
            OVER (PARTITION BY subject)), 2))::HUGEINT AS target
    FROM days
), shares AS (
    SELECT *, (target * weight) // sum(weight) OVER (PARTITION BY subject) AS kopecks,
        (target * weight) % sum(weight) OVER (PARTITION BY subject) AS remainder
    FROM targets WHERE plan_date >= '2025-10-16' AND revenue_plan > 0
), ranked AS (
    SELECT *, target - sum(kopecks) OVER (PARTITION BY subject) AS spare,
        row_number() OVER (
            PARTITION BY subject ORDER BY remainder DESC, article, plan_date) AS place
    FROM shares
)
SELECT article, plan_date, subject, revenue_plan::DOUBLE AS revenue_plan,
    ((kopecks + (place <= spare)::INT)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS revenue_rephased,
    margin_plan::DOUBLE * revenue_rephased::DOUBLE / revenue_plan::DOUBLE AS margin_rephased
FROM ranked
