-- uses: year_rows
WITH articles AS (
    SELECT article, sum(earned) AS total, count(*)::INT AS months,
        if(months >= 3, stddev_pop(earned) / avg(earned), NULL) AS variation
    FROM (
        SELECT article, plan_month, sum(revenue_fact) AS earned FROM year_rows
        WHERE plan_month <= 9 AND article IS NOT NULL GROUP BY ALL)
    GROUP BY article HAVING total > 0
)
SELECT article, total::DOUBLE AS revenue, row_number() OVER ranking AS place,
    (sum(total) OVER ranking - total)::DOUBLE / sum(total) OVER () AS share_before,
    CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc,
    months, variation,
    CASE WHEN variation <= 0.25 THEN 'X' WHEN variation <= 0.5 THEN 'Y'
        WHEN variation > 0.5 THEN 'Z'
        END AS xyz
FROM articles WINDOW ranking AS (ORDER BY total DESC, article)
