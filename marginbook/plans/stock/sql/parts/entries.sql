-- The dated rows, with null for each cell that isn't a single readable number.
-- uses: dated_plan
SELECT article, plan_date, plan_date - DATE '2025-10-16' AS ahead, sales_units,
    try_cast(rtrim(regexp_replace(replace(
        regexp_extract(COLUMNS('^(stock.*|unit_cost)_text$'), '^[^0-9#]*[0-9][0-9.,\pZ]*[^0-9]*$'),
        ',', '.'), '[^0-9.]', '', 'g'), '.') AS DECIMAL(18, 4))::DECIMAL(24, 4) AS '\1'
FROM dated_plan WHERE article IS NOT NULL AND plan_date IS NOT NULL
