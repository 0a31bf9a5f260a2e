-- The plan with each uploaded article-day in place of its own rows for that day.
-- uses: dated_plan, last_lines
SELECT * EXCLUDE (plan_date) FROM dated_plan ANTI JOIN last_lines USING (article, plan_date)
UNION ALL BY NAME
SELECT * EXCLUDE (plan_date, file_id, line_no, uploaded_at) FROM last_lines
