-- The last uploaded line of each article-day.
-- uses: accepted_lines
SELECT * FROM accepted_lines
QUALIFY row_number() OVER (
    PARTITION BY article, plan_date ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
