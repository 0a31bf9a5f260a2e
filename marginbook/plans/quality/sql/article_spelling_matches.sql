-- Two forms are one edit apart if their common start and end leave one character of the longer.
-- Edit distance in DuckDB counts bytes, so it serves only to rule out the distant pairs.
WITH forms AS (
    SELECT article, bool_or(listed) AS listed,
        translate(lower(regexp_replace(article, '[ \x{A0}]', '', 'g')),
            'авекмнорстх', 'abekmhopctx') AS form
    FROM (
        SELECT article, false AS listed FROM sales_plan
        UNION SELECT article, true FROM product_directory)
    WHERE article IS NOT NULL GROUP BY article
), near AS (
    SELECT typo.article, code.article AS code, (typo.form <> code.form)::INT AS distance
    FROM forms AS typo JOIN forms AS code ON levenshtein(typo.form, code.form) <= 4
    WHERE NOT typo.listed AND code.listed AND typo.form <> '' AND code.form <> ''
        AND abs(len(typo.form) - len(code.form)) <= 1
        AND true IN [
            left(typo.form, kept) = left(code.form, kept)
                AND right(typo.form, greatest(len(typo.form), len(code.form)) - kept - 1)
                    = right(code.form, greatest(len(typo.form), len(code.form)) - kept - 1)
            FOR kept IN range(greatest(len(typo.form), len(code.form)))]
    QUALIFY distance = min(distance) OVER (PARTITION BY typo.article)
)
SELECT article, min(code) AS matched_article, min(distance) AS distance, count(code) AS candidates
FROM forms LEFT JOIN near USING (article) WHERE NOT listed GROUP BY article
