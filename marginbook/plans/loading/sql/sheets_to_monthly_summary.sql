-- uses: plan_with_sheets as reported_plan, monthly_summary
SELECT * FROM monthly_summary
