-- uses: last_edits, last_lines
WITH sides AS (
    SELECT article, plan_date,
        [*COLUMNS('^plan_(year|month)$|_(plan|forecast|fact|units)$|^[^d].*_text$')] AS cells
    FROM (
        SELECT plan_date, COLUMNS(* EXCLUDE (plan_date))::TEXT
        FROM (FROM last_edits UNION ALL BY NAME FROM last_lines))
), pairs AS (
    SELECT article, plan_date, min(cells) AS one, max(cells) AS other FROM sides GROUP BY ALL
)
SELECT article, plan_date, change_id, editor_id, file_id, line_no,
    if(changed_at > uploaded_at, 'edit', 'upload') AS later, op = 'delete' AS is_deleted,
    if(is_deleted, NULL, array_to_string(list_filter(
        ['plan_year', 'plan_month', 'margin_plan', 'margin_forecast', 'revenue_plan',
            'revenue_fact', 'orders_fact', 'sales_units', 'run_rate_text', 'margin_month_fact_text',
            'buyout_text', 'ads_plan_text', 'ads_fact_text', 'money_in_goods_text', 'stock_text',
            'stock_ff_text', 'stock_wb_transit_text', 'unit_cost_text', 'cash_in_plan_text'],
        lambda name, place: one[place] IS DISTINCT FROM other[place]), ', ')) AS differing
FROM last_edits JOIN last_lines USING (article, plan_date) JOIN pairs USING (article, plan_date)
WHERE is_deleted OR differing <> ''
