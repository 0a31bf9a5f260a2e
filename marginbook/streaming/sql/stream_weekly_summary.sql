-- uses: weekly_summary
SELECT * FROM weekly_summary
