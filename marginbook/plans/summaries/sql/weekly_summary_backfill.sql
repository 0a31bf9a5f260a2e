-- uses: requested_runs as runs, weekly_runs
SELECT * FROM weekly_runs
