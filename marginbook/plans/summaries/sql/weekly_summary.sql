-- uses: weekly_runs
SELECT * EXCLUDE (run_id) FROM weekly_runs ORDER BY week NULLS LAST, article NULLS LAST
