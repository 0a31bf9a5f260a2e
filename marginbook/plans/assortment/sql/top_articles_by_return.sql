-- uses: year_rows, subjects
WITH returns AS (
    SELECT article, plan_month, sum(margin_forecast)::DOUBLE AS margin,
        avg(money_in_goods) FILTER (money_in_goods > 0) AS money,
        (120000 * sum(margin_forecast) * count(*) FILTER (money_in_goods > 0))::HUGEINT
            / (10000 * sum(money_in_goods))::HUGEINT AS gm_roi_year,
        unnest(['best', 'worst']) AS side
    FROM year_rows WHERE article IS NOT NULL GROUP BY article, plan_month HAVING money > 0
)
SELECT subject, plan_month, side,
    (row_number() OVER (PARTITION BY subject, plan_month, side
        ORDER BY if(side = 'best', -gm_roi_year, gm_roi_year), article))::INT AS place,
    article, margin AS margin_forecast, money AS money_in_goods, gm_roi_year
FROM returns LEFT JOIN subjects USING (article) QUALIFY place <= 10
