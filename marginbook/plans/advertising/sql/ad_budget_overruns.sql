-- uses: day_rows
WITH running AS (
    SELECT article, date_trunc('month', plan_date)::DATE AS month_start, plan_date, ads_fact,
        orders_fact, sum(ads_plan) OVER whole_month AS allowed,
        sum(ads_fact) OVER (whole_month ORDER BY plan_date) AS so_far
    FROM day_rows WINDOW whole_month AS (PARTITION BY article, last_day(plan_date))
), overruns AS (
    SELECT article, month_start, min(plan_date) AS overrun_date
    FROM running WHERE allowed > 0 AND so_far > allowed GROUP BY ALL
)
SELECT article, month_start, allowed::DOUBLE AS budget, sum(ads_fact)::DOUBLE AS spent,
    (sum(ads_fact) - allowed)::DOUBLE AS overrun, overrun_date,
    sum(if(plan_date > overrun_date, ads_fact, 0))::DOUBLE AS spent_after,
    sum(if(plan_date > overrun_date, orders_fact, 0))::DOUBLE AS orders_after
FROM running JOIN overruns USING (article, month_start)
GROUP BY article, month_start, allowed, overrun_date
