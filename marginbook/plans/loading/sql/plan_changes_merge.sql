-- uses: dated_plan, last_edits
SELECT * EXCLUDE (plan_date) FROM dated_plan ANTI JOIN last_edits USING (article, plan_date)
UNION ALL BY NAME
SELECT * EXCLUDE (plan_date, changed_at, logged_at, editor_id, op)
FROM last_edits WHERE op = 'upsert'
