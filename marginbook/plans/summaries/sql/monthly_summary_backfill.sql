-- uses: requested_runs as runs, monthly_runs
SELECT * FROM monthly_runs
