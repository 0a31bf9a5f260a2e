-- uses: accepted_lines
SELECT * EXCLUDE (plan_date, uploaded_at) FROM accepted_lines
