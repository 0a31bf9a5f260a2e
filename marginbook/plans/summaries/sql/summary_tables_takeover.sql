-- uses: monthly_summary, weekly_summary
WITH summary_rows AS (
    SELECT 'monthly' AS report, to_json(line) AS line FROM monthly_summary AS line
    UNION ALL
    SELECT 'weekly', to_json(line) FROM weekly_summary AS line
), cells AS (
    SELECT report, unnest(json_keys(line)) AS name, unnest(line ->> '$.*') AS cell,
        generate_subscripts(json_keys(line), 1)::INT AS position
    FROM summary_rows
), titles(name, title) AS (
    VALUES ('article', 'артикул'), ('plan_month', 'мес'), ('subject', 'предмет'),
        ('plan_year', 'год'), ('week', 'нед')
)
SELECT report, position, coalesce(title, name) AS column_name, count(*) AS row_count,
    count(cell) AS filled, sum(try_cast(cell AS DOUBLE)) FILTER (title IS NULL) AS total
FROM cells LEFT JOIN titles USING (name) GROUP BY 1, 2, 3
