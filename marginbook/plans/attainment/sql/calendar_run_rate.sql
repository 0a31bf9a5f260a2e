-- uses: year_rows
WITH months AS (
    SELECT article, plan_month, sum(revenue_plan) AS planned, sum(revenue_fact) AS earned,
        CASE WHEN plan_month < 10 THEN 31 WHEN plan_month = 10 THEN 15 ELSE 0 END AS days_due
    FROM year_rows GROUP BY article, plan_month
)
SELECT article, plan_month, planned::DOUBLE AS revenue_plan, earned::DOUBLE AS revenue_fact,
    days_due / 31 AS elapsed, (planned * days_due)::DOUBLE / 31 AS revenue_due,
    if(revenue_due > 0, revenue_fact / revenue_due, 0) AS tempo,
    (sum(planned * days_due) OVER so_far)::DOUBLE / 31 AS ytd_due,
    (sum(earned) OVER so_far)::DOUBLE AS ytd_fact,
    if(ytd_due > 0, ytd_fact / ytd_due, 0) AS ytd_tempo,
    CASE WHEN revenue_due <= 0 THEN 'not_due' WHEN earned * 31 < planned * days_due THEN 'behind'
        ELSE 'on_track' END AS status
FROM months WINDOW so_far AS (PARTITION BY article ORDER BY plan_month)
