-- uses: dated_plan
WITH entered AS (
    SELECT * EXCLUDE (date_text) FROM dated_plan WHERE article IS NOT NULL AND plan_date IS NOT NULL
), all_rows AS (
    SELECT article, plan_date, count(*) AS row_count,
        sum(revenue_plan) AS planned, sum(revenue_fact) AS earned
    FROM entered GROUP BY ALL
), one_each AS (
    SELECT article, plan_date, count(*) AS versions,
        sum(revenue_plan) AS planned, sum(revenue_fact) AS earned
    FROM (SELECT DISTINCT * FROM entered) GROUP BY ALL
)
SELECT article, plan_date, row_count, versions,
    CASE versions WHEN 1 THEN 'copies' WHEN row_count THEN 'conflict' ELSE 'mixed' END AS kind,
    coalesce(all_rows.planned - one_each.planned, 0)::DOUBLE AS excess_revenue_plan,
    coalesce(all_rows.earned - one_each.earned, 0)::DOUBLE AS excess_revenue_fact
FROM all_rows JOIN one_each USING (article, plan_date) WHERE row_count > 1
