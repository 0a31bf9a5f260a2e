-- uses: dated_plan, subjects
WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, subject, article, month(plan_date)::INT AS month,
        sum(orders_fact)::DOUBLE AS y, count(*) AS n, 1::DOUBLE AS factor
    FROM dated_plan LEFT JOIN subjects USING (article)
    WHERE article IS NOT NULL AND plan_date < DATE '2025-10-01' AND orders_fact >= 0
    GROUP BY subject, article, month HAVING y > 0
    UNION ALL
    SELECT sweep + 1, subject, article, month, y, n,
        sum(y) OVER (PARTITION BY subject, month)
            / sum(n * level) OVER (PARTITION BY subject, month)
    FROM (
        SELECT *,
            sum(y) OVER (PARTITION BY article)
                / sum(n * factor) OVER (PARTITION BY article) AS level
        FROM sweeps WHERE sweep < 20)
)
SELECT subject, month, count(*) AS articles,
    avg(factor) / avg(avg(factor)) OVER (PARTITION BY subject) AS seasonal_index
FROM sweeps WHERE sweep = 20 GROUP BY subject, month
