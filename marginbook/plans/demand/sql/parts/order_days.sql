-- The orders of each past article-day for which any were entered.
-- uses: dated_plan
SELECT article, plan_date, sum(orders_fact) AS orders FROM dated_plan
WHERE article IS NOT NULL AND plan_date < DATE '2025-10-16' AND orders_fact IS NOT NULL
GROUP BY ALL
