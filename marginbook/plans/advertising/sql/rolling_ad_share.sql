-- uses: day_rows
SELECT article, plan_date,
    (sum(ads) OVER one_week)::DOUBLE AS ads_7, (sum(earned) OVER one_week)::DOUBLE AS revenue_7,
    if(revenue_7 > 0, ads_7 / revenue_7, 0) AS drr_7,
    (sum(ads) OVER four_weeks)::DOUBLE AS ads_28,
    (sum(earned) OVER four_weeks)::DOUBLE AS revenue_28,
    if(revenue_28 > 0, ads_28 / revenue_28, 0) AS drr_28,
    (count(*) OVER four_weeks)::INT AS days_28
FROM (
    SELECT article, plan_date, sum(ads_fact) AS ads, sum(revenue_fact) AS earned
    FROM day_rows WHERE plan_date < DATE '2025-10-16' GROUP BY ALL)
WINDOW one_week AS (PARTITION BY article ORDER BY plan_date RANGE INTERVAL 6 DAY PRECEDING),
    four_weeks AS (PARTITION BY article ORDER BY plan_date RANGE INTERVAL 27 DAY PRECEDING)
