-- The plan before and after the edits, told apart by a mark before each article.
-- uses: plan_changes_merge
SELECT * REPLACE ('<' || article AS article) FROM sales_plan
UNION ALL BY NAME
SELECT * REPLACE ('>' || article AS article) FROM plan_changes_merge
