-- uses: amounts, subjects
WITH windows AS (
    SELECT subject, date_trunc('week', plan_date)::DATE - days_back AS window_start,
        count(*) AS row_count, sum(ads_fact)::DOUBLE AS ads_fact,
        sum(revenue_fact)::DOUBLE AS revenue_fact
    FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM amounts)
    LEFT JOIN subjects USING (article)
    WHERE plan_date < DATE '2025-10-16' GROUP BY ALL
)
SELECT *, if(revenue_fact > 0, ads_fact / revenue_fact, 0) AS drr_fact FROM windows
