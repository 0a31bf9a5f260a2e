-- uses: day_rows
WITH weeks AS (
    SELECT article, week_start,
        isoyear(week_start)::INT AS iso_year, week(week_start)::INT AS iso_week,
        count(DISTINCT plan_date)::INT AS days,
        sum(margin_plan)::DOUBLE AS margin_plan, sum(margin_forecast)::DOUBLE AS margin_forecast,
        sum(revenue_plan)::DOUBLE AS revenue_plan,
        sum(revenue_forecast)::DOUBLE AS revenue_forecast,
        sum(revenue_fact) AS revenue_fact, sum(sales_units)::DOUBLE AS sales,
        sum(ads_fact)::DOUBLE AS ads_fact,
        (sum(stock) FILTER (plan_date = latest))::DOUBLE AS closing_stock
    FROM (
        SELECT *, date_trunc('week', plan_date)::DATE AS week_start,
            max(plan_date) OVER (PARTITION BY article, yearweek(plan_date)) AS latest
        FROM day_rows)
    GROUP BY article, week_start
)
SELECT own.* REPLACE (own.revenue_fact::DOUBLE AS revenue_fact),
    if(own.revenue_fact > 0, own.ads_fact / own.revenue_fact, 0) AS drr_fact,
    (own.revenue_fact - earlier.revenue_fact)::DOUBLE AS revenue_change
FROM weeks AS own LEFT JOIN weeks AS earlier
    ON earlier.article = own.article AND earlier.week_start = own.week_start - 7
