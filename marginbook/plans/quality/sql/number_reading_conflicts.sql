WITH readings AS (
    SELECT column_name, cell IS NOT NULL AS filled, cell < 0 AS signed,
        coalesce(cell, 0) AS monthly, coalesce(abs(cell), 0) AS weekly
    FROM sales_plan UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS('_(plan|forecast|fact|units)$')))
    WHERE plan_year = 2025
    UNION ALL
    SELECT column_name, cell IS NOT NULL, regexp_matches(cell, '^[^0-9]*-[^0-9]*[0-9]'),
        coalesce(try_cast(rtrim(regexp_replace(replace(cell, ',', '.'), '[^0-9.]', '', 'g'), '.')
            AS DECIMAL(18, 4)), 0),
        coalesce(try_cast(regexp_replace(cell, '[^0-9.]', '', 'g') AS DECIMAL(18, 4)), 0)
    FROM sales_plan UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[^d].*_text$')))
    WHERE plan_year = 2025
)
SELECT column_name,
    count(*) FILTER (filled) AS filled,
    count(*) FILTER (monthly <> weekly) AS differing,
    count(*) FILTER (signed) AS signed,
    sum(monthly)::DOUBLE AS monthly_total, sum(weekly)::DOUBLE AS weekly_total
FROM readings GROUP BY column_name
