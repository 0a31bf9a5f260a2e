-- uses: day_rows, subjects
WITH standing AS (
    SELECT article, known_on + age::INT AS plan_date, min(age) AS age, arg_min(money, age) AS money
    FROM (
        SELECT article, plan_date AS known_on, sum(money_in_goods) AS money, unnest(range(8)) AS age
        FROM day_rows WHERE regexp_matches(money_in_goods_text, '[0-9]')
            GROUP BY article, plan_date)
    GROUP BY 1, 2
)
SELECT subject, plan_date, count(*) AS articles, count(*) FILTER (age > 0) AS carried,
    sum(money)::DOUBLE AS money_in_goods
FROM standing LEFT JOIN subjects USING (article) WHERE plan_date < DATE '2025-10-16' GROUP BY ALL
