-- uses: dated_plan, last_lines
WITH days AS (
    SELECT file_id, count(old.date_text) AS old_rows,
        count(old.revenue_fact) > 0 AND count(new.revenue_fact) = 0 AS loses_fact,
        coalesce(min(new.margin_plan), 0) - coalesce(sum(old.margin_plan), 0) AS margin,
        coalesce(min(new.revenue_plan), 0) - coalesce(sum(old.revenue_plan), 0) AS planned,
        coalesce(min(new.revenue_fact), 0) - coalesce(sum(old.revenue_fact), 0) AS earned
    FROM last_lines AS new LEFT JOIN dated_plan AS old USING (article, plan_date)
    GROUP BY file_id, line_no
)
SELECT file_id, count(*) FILTER (old_rows = 0) AS days_added,
    count(*) FILTER (old_rows > 0) AS days_replaced,
    coalesce(sum(old_rows), 0)::BIGINT AS rows_replaced, count(*) FILTER (loses_fact) AS facts_lost,
    coalesce(sum(margin), 0)::DOUBLE AS margin_plan_change,
    coalesce(sum(planned), 0)::DOUBLE AS revenue_plan_change,
    coalesce(sum(earned), 0)::DOUBLE AS revenue_fact_change
FROM (SELECT DISTINCT file_id FROM plan_sheets) LEFT JOIN days USING (file_id) GROUP BY file_id
