-- uses: day_rows
WITH pieces AS (
    SELECT article, month(plan_date)::INT AS month,
        date_trunc('week', plan_date)::DATE AS week_start,
        count(DISTINCT plan_date)::INT AS days,
        sum(revenue_plan) AS planned, sum(revenue_forecast) AS forecast
    FROM day_rows WHERE year(plan_date) = 2025 GROUP BY ALL
)
SELECT article, month, week_start, days,
    planned::DOUBLE AS revenue_plan, forecast::DOUBLE AS revenue_forecast,
    (sum(planned) OVER whole_month)::DOUBLE AS month_plan,
    (sum(planned) OVER (whole_month ORDER BY week_start))::DOUBLE AS cum_plan,
    (sum(forecast) OVER (whole_month ORDER BY week_start))::DOUBLE AS cum_forecast,
    if(month_plan > 0, cum_plan / month_plan, 0) AS percent_plan,
    if(month_plan > 0, cum_forecast / month_plan, 0) AS percent_fact
FROM pieces WINDOW whole_month AS (PARTITION BY article, month)
