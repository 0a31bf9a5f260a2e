-- The mean cost is rounded in whole numbers, so that no division loses a digit.
-- uses: day_rows
WITH days AS (
    SELECT article, plan_date, sum(stock)::DOUBLE AS stock,
        sum((stock * 10000)::HUGEINT) AS weight,
        (sum((stock * 10000)::HUGEINT * (unit_cost * 10000)::HUGEINT) + 50 * weight)
            // (100 * weight) AS kopecks
    FROM day_rows WHERE stock > 0 AND unit_cost > 0 GROUP BY article, plan_date
)
SELECT article, plan_date, lag(plan_date) OVER timeline AS previous_date,
    lag(kopecks) OVER timeline / 100 AS previous_cost, kopecks / 100 AS unit_cost, stock,
    (kopecks - lag(kopecks) OVER timeline) * stock / 100 AS revaluation
FROM days WINDOW timeline AS (PARTITION BY article ORDER BY plan_date)
QUALIFY revaluation <> 0
