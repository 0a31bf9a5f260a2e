-- uses: subjects
WITH selling AS (
    SELECT article, plan_year, plan_month, sum(revenue_fact) AS earned FROM sales_plan
    WHERE article IS NOT NULL AND plan_month BETWEEN 1 AND 9 GROUP BY ALL HAVING earned > 0
), paired AS (
    SELECT article, plan_month, this_year.earned AS later, last_year.earned AS earlier
    FROM (FROM selling WHERE plan_year = 2025) AS this_year
    FULL JOIN (FROM selling WHERE plan_year = 2024) AS last_year USING (article, plan_month)
)
SELECT subject, plan_month,
    coalesce(sum(later), 0)::DOUBLE AS revenue, coalesce(sum(earlier), 0)::DOUBLE AS revenue_before,
    count(later - earlier) AS continuing,
    coalesce(sum(later - earlier), 0)::DOUBLE AS continuing_change,
    sum(if(earlier IS NULL, later, 0))::DOUBLE AS new_revenue,
    sum(if(later IS NULL, earlier, 0))::DOUBLE AS lost_revenue,
    continuing_change / sum(earlier) FILTER (later IS NOT NULL) AS growth
FROM paired LEFT JOIN subjects USING (article) GROUP BY subject, plan_month
