-- uses: last_lines
SELECT article, plan_date, file_id, line_no, uploaded_at,
    * EXCLUDE (article, plan_date, file_id, line_no, uploaded_at, date_text)
FROM last_lines
