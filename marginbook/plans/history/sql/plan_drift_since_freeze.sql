-- Both versions of the plan are built in full.
-- uses: dated_plan, edits, plan_changes_merge
WITH frozen_edits AS (
    SELECT * FROM edits WHERE logged_at < TIMESTAMP '2025-11-01'
    QUALIFY row_number() OVER (
        PARTITION BY article, plan_date ORDER BY changed_at DESC, change_id DESC) = 1
), versions AS (
    SELECT true AS frozen, * FROM dated_plan ANTI JOIN frozen_edits USING (article, plan_date)
    UNION ALL BY NAME SELECT true AS frozen, * FROM frozen_edits WHERE op = 'upsert'
    UNION ALL BY NAME SELECT false AS frozen, * FROM plan_changes_merge
)
SELECT article, plan_month,
    coalesce(sum(margin_plan) FILTER (frozen), 0)::DOUBLE AS margin_frozen,
    coalesce(sum(margin_plan) FILTER (NOT frozen), 0)::DOUBLE AS margin_current,
    coalesce(sum(revenue_plan) FILTER (frozen), 0)::DOUBLE AS revenue_frozen,
    coalesce(sum(revenue_plan) FILTER (NOT frozen), 0)::DOUBLE AS revenue_current
FROM versions WHERE plan_year = 2025 AND plan_month BETWEEN 1 AND 12
GROUP BY article, plan_month
HAVING margin_frozen <> margin_current OR revenue_frozen <> revenue_current
