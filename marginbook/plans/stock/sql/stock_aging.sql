-- Units are numbered as they arrive; those beyond the number that has left are still there.
-- uses: past_entries as chosen_entries, settled_counts
WITH steps AS (
    SELECT article, -ahead AS age, max(plan_date) OVER (PARTITION BY article) AS stock_date,
        stock - lag(stock, 1, 0) OVER (PARTITION BY article ORDER BY plan_date) AS step
    FROM settled_counts
), lots AS (
    SELECT article, age, stock_date,
        least(step, sum(greatest(step, 0)) OVER (PARTITION BY article ORDER BY age DESC)
            + sum(least(step, 0)) OVER (PARTITION BY article)) AS units
    FROM steps QUALIFY units > 0
)
SELECT article, stock_date, sum(units)::DOUBLE AS stock,
    sum(if(age <= 30, units, 0))::DOUBLE AS units_to_30,
    sum(if(age BETWEEN 31 AND 90, units, 0))::DOUBLE AS units_to_90,
    sum(if(age > 90, units, 0))::DOUBLE AS units_over_90,
    sum(age * units::DOUBLE) / sum(units) AS mean_age_days, max(age)::INT AS oldest_days
FROM lots WHERE stock_date >= DATE '2025-10-09' GROUP BY ALL
