-- uses: year_rows, current_codes
SELECT coalesce(code, article) AS current_article, plan_month, coalesce(size, 1) AS family_size,
    count(DISTINCT article) AS codes_used,
    sum(COLUMNS(['margin_plan', 'margin_forecast', 'revenue_plan', 'revenue_fact']))::DOUBLE
FROM year_rows LEFT JOIN current_codes USING (article)
WHERE article IS NOT NULL GROUP BY 1, 2, 3
