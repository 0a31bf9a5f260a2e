-- uses: year_rows, subjects
WITH months AS (
    SELECT article, plan_month, sum(revenue_fact) AS fact,
        sum(revenue_plan) - fact AS plan_miss, sum(revenue_forecast) - fact AS forecast_miss
    FROM year_rows WHERE plan_month <= 9 AND article IS NOT NULL GROUP BY article, plan_month
)
SELECT subject, plan_month, count(*) AS articles, sum(fact)::DOUBLE AS revenue_fact,
    if(revenue_fact > 0, sum(abs(plan_miss)) / revenue_fact, NULL) AS plan_error,
    if(revenue_fact > 0, sum(plan_miss) / revenue_fact, NULL) AS plan_bias,
    if(revenue_fact > 0, sum(abs(forecast_miss)) / revenue_fact, NULL) AS forecast_error,
    if(revenue_fact > 0, sum(forecast_miss) / revenue_fact, NULL) AS forecast_bias,
    count(*) FILTER (abs(forecast_miss) < abs(plan_miss)) AS forecast_closer
FROM months LEFT JOIN subjects USING (article) GROUP BY subject, plan_month
