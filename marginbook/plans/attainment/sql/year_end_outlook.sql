-- uses: day_rows
WITH totals AS (
    SELECT article, sum(revenue_plan) AS planned,
        sum(if(age > 0, revenue_fact, 0)) AS earned, sum(if(age > 0, 0, revenue_plan)) AS remaining,
        sum(revenue_fact) FILTER (age BETWEEN 1 AND 28) AS lately_earned,
        sum(revenue_plan) FILTER (age BETWEEN 1 AND 28) AS lately_planned
    FROM (SELECT *, DATE '2025-10-16' - plan_date AS age FROM day_rows WHERE year(plan_date) = 2025)
    GROUP BY article
)
SELECT article, planned::DOUBLE AS year_plan, earned::DOUBLE AS fact_to_date,
    remaining::DOUBLE AS remaining_plan,
    if(lately_planned > 0, lately_earned::DOUBLE / lately_planned, 1) AS pace,
    fact_to_date + pace * remaining_plan AS outlook,
    if(planned > 0, outlook / year_plan, 0) AS attainment,
    if(remaining > 0, greatest(planned - earned, 0) / remaining_plan, 0) AS needed_pace
FROM totals
