-- uses: year_rows
WITH months AS (
    SELECT article, plan_month, sum(orders_fact)::DOUBLE AS orders_fact,
        sum(revenue_forecast)::DOUBLE AS revenue_forecast, sum(revenue_fact)::DOUBLE AS revenue_fact
    FROM year_rows WHERE plan_month <= 9 AND buyout > 0 GROUP BY ALL
)
SELECT *, 100 * revenue_forecast / orders_fact AS buyout_plan,
    100 * revenue_fact / orders_fact AS buyout_actual,
    100 * sum(revenue_fact) OVER three_months
        / sum(orders_fact) OVER three_months AS buyout_trailing
FROM months WHERE orders_fact > 0
WINDOW three_months AS (PARTITION BY article ORDER BY plan_month RANGE 2 PRECEDING)
