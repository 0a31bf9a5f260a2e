-- The lines that load, with their numbers in the plan's types.
-- uses: judged_lines
SELECT file_id, line_no, article, date_text,
    try_cast(COLUMNS('^(plan_year|plan_month)$') AS INT) AS '\1',
    try_cast(replace(regexp_replace(COLUMNS('^(.*_(?:plan|forecast|fact|units))$'),
        '[ \x{A0}]', '', 'g'), ',', '.') AS DECIMAL(18, 4)) AS '\1',
    COLUMNS('^[^d].*_text$'), plan_date, uploaded_at
FROM judged_lines WHERE verdict = 'accepted'
