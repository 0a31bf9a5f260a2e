-- uses: year_rows
WITH counted AS (
    SELECT article, count(revenue_fact) AS plan_rows, count(listed) AS directory_rows,
        count(DISTINCT subject) AS subjects, coalesce(sum(revenue_fact), 0)::DOUBLE AS revenue_fact
    FROM (
        SELECT article, revenue_fact FROM year_rows
        UNION ALL BY NAME
        SELECT article, subject, true AS listed FROM product_directory)
    WHERE article IS NOT NULL GROUP BY article
)
SELECT article,
    CASE
        WHEN plan_rows = 0 THEN 'unused'
        WHEN directory_rows = 0 THEN 'unlisted'
        WHEN subjects > 1 THEN 'ambiguous'
        WHEN directory_rows > 1 THEN 'repeated'
        WHEN subjects = 0 THEN 'no_subject'
        ELSE 'ok'
    END AS status,
    plan_rows, directory_rows, subjects, revenue_fact,
    revenue_fact * greatest(directory_rows - 1, 0) AS overcounted_revenue
FROM counted
