-- uses: amounts
SELECT
    CASE
        WHEN plan_date IS NULL THEN 'no_date'
        WHEN plan_year IS NULL THEN 'no_year'
        WHEN coalesce(plan_month, 0) NOT BETWEEN 1 AND 12 THEN 'bad_month'
        WHEN plan_year <> year(plan_date) THEN 'year_differs'
        WHEN plan_month <> month(plan_date) THEN 'month_differs'
        WHEN isoyear(plan_date) <> year(plan_date) THEN 'week_of_other_year'
    END AS problem,
    plan_year, plan_month, count(*) AS row_count, count(DISTINCT article) AS articles,
    sum(revenue_plan)::DOUBLE AS revenue_plan, sum(revenue_fact)::DOUBLE AS revenue_fact
FROM amounts WHERE problem IS NOT NULL GROUP BY ALL
