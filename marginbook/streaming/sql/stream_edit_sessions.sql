-- uses: dated_changes
WITH marked AS (
    SELECT *,
        changed_at - lag(changed_at) OVER (PARTITION BY editor_id ORDER BY changed_at) AS pause
    FROM dated_changes WHERE editor_id IS NOT NULL
)
SELECT editor_id, min(changed_at) AS session_start, max(changed_at) AS session_end,
    count(*) AS changes, count(*) FILTER (op = 'delete') AS deletes,
    count(DISTINCT article) AS articles
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY editor_id ORDER BY changed_at) AS session
    FROM marked)
GROUP BY editor_id, session
