-- Each renamed code with its current one. A family is named by the smallest code that it reaches.
WITH RECURSIVE links AS (
    SELECT unnest([old_article, new_article]) AS here, unnest([new_article, old_article]) AS there
    FROM article_renames WHERE old_article <> new_article
), reached AS (
    SELECT here AS article, here AS origin FROM links
    UNION
    SELECT there, origin FROM reached JOIN links ON here = article WHERE origin < there
), members AS (
    SELECT article, min(origin) AS family FROM reached GROUP BY article
), families AS (
    SELECT family, count(DISTINCT article) AS size,
        first(new_article ORDER BY renamed_at DESC NULLS LAST, rename_id DESC) AS code
    FROM members LEFT JOIN article_renames ON article = old_article AND old_article <> new_article
    GROUP BY family
)
SELECT article, code, size FROM members JOIN families USING (family)
