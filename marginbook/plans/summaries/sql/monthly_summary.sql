-- uses: monthly_runs
SELECT * EXCLUDE (run_id) FROM monthly_runs ORDER BY article NULLS LAST, plan_month
