-- uses: typed
WITH cells AS (
    UNPIVOT (SELECT *, date_text AS day_as_typed FROM typed WHERE plan_year = 2025)
    ON COLUMNS('_text$') INTO NAME column_name VALUE cell_text
), checked AS (
    SELECT 'weekly' AS report, regexp_replace(cell_text, '[^0-9.]', '', 'g') AS rest, * FROM cells
    UNION ALL
    SELECT 'monthly',
        rtrim(regexp_replace(replace(cell_text, ',', '.'), '[^0-9.]', '', 'g'), '.'), *
    FROM cells
    WHERE plan_month BETWEEN 1 AND 12
        AND column_name NOT IN ('run_rate_text', 'margin_month_fact_text', 'cash_in_plan_text')
        AND (column_name <> 'unit_cost_text' OR stock > 0)
)
SELECT report, column_name, article, day_as_typed AS date_text, cell_text, count(*) AS row_count
FROM checked
WHERE if(column_name = 'date_text', plan_date IS NULL,
    rest <> '' AND try_cast(rest AS DECIMAL(18, 4)) IS NULL)
GROUP BY ALL
