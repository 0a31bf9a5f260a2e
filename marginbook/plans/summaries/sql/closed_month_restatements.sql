-- Both summaries are built in full and compared figure by figure.
-- uses: both_plans as reported_plan, monthly_summary
SELECT article[2:] AS article, plan_month, figure,
    min(amount) FILTER (article[1] = '<') AS published,
    min(amount) FILTER (article[1] = '>') AS restated
FROM (
    UNPIVOT monthly_summary ON COLUMNS(* EXCLUDE (article, plan_month, end_of_month, subject))
    INTO NAME figure VALUE amount)
WHERE plan_month <= 9
GROUP BY 1, 2, 3
HAVING coalesce(abs(restated - published) > 1e-12 * abs(published),
    coalesce(published, restated) IS NOT NULL)
