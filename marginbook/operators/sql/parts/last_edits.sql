-- The last edit of each article-day.
-- uses: edits
SELECT * FROM edits
QUALIFY row_number() OVER (
    PARTITION BY article, plan_date ORDER BY changed_at DESC, change_id DESC) = 1
