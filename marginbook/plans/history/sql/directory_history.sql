WITH moments AS (
    SELECT article, changed_at, op, if(op = 'upsert', subject, NULL) AS subject
    FROM directory_changes WHERE op IN ('upsert', 'delete') AND article IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM moments WINDOW timeline AS (PARTITION BY article ORDER BY changed_at)
    QUALIFY op IS DISTINCT FROM lag(op) OVER timeline
        OR subject IS DISTINCT FROM lag(subject) OVER timeline
)
SELECT article, (row_number() OVER (PARTITION BY article ORDER BY changed_at))::INT AS version,
    subject, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY article ORDER BY changed_at) valid_to
    FROM turns)
WHERE op = 'upsert'
