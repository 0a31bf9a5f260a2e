-- uses: day_rows
WITH running AS (
    SELECT DISTINCT article, plan_date, sum(margin_plan) OVER whole_month AS planned,
        sum(margin_forecast) OVER (whole_month ORDER BY plan_date) AS earned
    FROM day_rows WINDOW whole_month AS (PARTITION BY article, last_day(plan_date))
)
SELECT article, plan_date, planned::DOUBLE AS month_plan, earned::DOUBLE AS margin_to_date,
    month_plan * day(plan_date) / day(last_day(plan_date)) AS runrate,
    if(month_plan > 0, margin_to_date / month_plan, 0) AS percent_fact,
    if(runrate > 0, margin_to_date / runrate, 0) AS tempo,
    greatest(planned - earned, 0)::DOUBLE / nullif(last_day(plan_date) - plan_date, 0)
        AS needed_per_day
FROM running WHERE plan_date < DATE '2025-10-16'
