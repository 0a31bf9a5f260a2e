-- uses: typed
SELECT article, count(*)::INT AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    if(count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared
FROM (
    SELECT article, plan_date, sum(ads_fact) AS x, sum(orders_fact) AS y FROM typed
    WHERE article IS NOT NULL AND plan_date < DATE '2025-10-16' AND orders_fact IS NOT NULL
        AND regexp_matches(ads_fact_text, '[0-9]')
    GROUP BY ALL)
GROUP BY article HAVING days >= 28 AND count(DISTINCT x) > 1
