WITH winners AS (
    SELECT * FROM directory_changes WHERE op IN ('upsert', 'delete') AND article IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT article, subject, NULL::BIGINT AS change_id
FROM product_directory ANTI JOIN winners USING (article)
UNION ALL
SELECT article, subject, change_id FROM winners WHERE op = 'upsert'
