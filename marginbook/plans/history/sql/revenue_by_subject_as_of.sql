-- uses: day_rows, subjects
WITH assignments AS (
    SELECT * FROM directory_changes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY article, changed_at ORDER BY change_id DESC) = 1
)
SELECT CASE WHEN op IS NULL THEN subjects.subject WHEN op = 'upsert' THEN assignments.subject END
        AS subject,
    date_trunc('month', plan_date)::DATE AS month_start,
    count(*) AS row_count, count(DISTINCT day_rows.article) AS articles,
    sum(revenue_plan)::DOUBLE AS revenue_plan, sum(revenue_fact)::DOUBLE AS revenue_fact,
    sum(margin_forecast)::DOUBLE AS margin_forecast
FROM day_rows
ASOF LEFT JOIN assignments
    ON day_rows.article = assignments.article AND (plan_date + 1)::TIMESTAMP > changed_at
LEFT JOIN subjects ON subjects.article = day_rows.article
GROUP BY 1, 2
