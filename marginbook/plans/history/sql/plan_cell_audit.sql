-- uses: edits
SELECT change_id, column_name, article, plan_date, changed_at, editor_id,
    lag(change_id) OVER cell AS previous_change_id, lag(editor_id) OVER cell AS previous_editor_id,
    lag(new_value) OVER cell AS old_value, new_value
FROM (
    SELECT *,
        unnest(['margin_plan', 'revenue_plan', 'ads_plan_text', 'buyout_text', 'unit_cost_text'])
            AS column_name,
        unnest([margin_plan::TEXT, revenue_plan::TEXT, ads_plan_text, buyout_text, unit_cost_text])
            AS new_value
    FROM edits)
WINDOW cell AS (PARTITION BY article, plan_date, column_name ORDER BY changed_at, change_id)
QUALIFY op = 'upsert' AND lag(op) OVER cell = 'upsert' AND old_value IS DISTINCT FROM new_value
