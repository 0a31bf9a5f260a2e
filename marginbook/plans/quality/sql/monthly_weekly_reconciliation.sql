-- uses: year_rows, weekly_rows
WITH readings AS (
    UNPIVOT (
        SELECT 'monthly' AS report, * FROM year_rows
        UNION ALL BY NAME
        SELECT 'weekly' AS report, *, orders_fact * buyout * 0.01 AS revenue_forecast
        FROM weekly_rows WHERE plan_year = 2025)
    ON margin_plan, margin_forecast, revenue_plan, revenue_fact, revenue_forecast
    INTO NAME measure VALUE amount
), totals AS (
    SELECT article, measure,
        sum(if(report = 'monthly', amount, 0)) AS monthly_total,
        sum(if(report = 'weekly', amount, 0)) AS weekly_total,
        sum(if(plan_month BETWEEN 1 AND 12, 0, amount)) AS from_bad_month,
        weekly_total - monthly_total - from_bad_month AS from_reading
    FROM readings GROUP BY article, measure
)
SELECT article, measure, COLUMNS('_total$|^from_')::DOUBLE
FROM totals WHERE from_bad_month <> 0 OR from_reading <> 0
