-- uses: day_rows
WITH days AS (
    SELECT article, plan_date, sum(stock) AS stock,
        sum(revenue_plan) AS planned, sum(revenue_fact) AS earned
    FROM day_rows WHERE has_stock AND plan_date < DATE '2025-10-16' GROUP BY ALL
), spells AS (
    SELECT article, min(plan_date) AS first_day, max(plan_date) AS last_day, count(*)::INT AS days,
        sum(planned)::DOUBLE AS revenue_plan, sum(earned)::DOUBLE AS revenue_fact,
        greatest(sum(planned - earned), 0)::DOUBLE AS missed_revenue
    FROM (
        SELECT *, plan_date - (rank() OVER (PARTITION BY article ORDER BY plan_date))::INT AS spell
        FROM days WHERE stock = 0)
    GROUP BY article, spell
)
SELECT spells.*, coalesce(stock > 0, false) AS restocked
FROM spells LEFT JOIN days ON days.article = spells.article AND plan_date = last_day + 1
