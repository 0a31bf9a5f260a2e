-- uses: day_rows
WITH gaps AS (
    SELECT article, plan_date + 1 AS gap_start,
        lead(plan_date) OVER (PARTITION BY article ORDER BY plan_date) - 1 AS gap_end
    FROM (SELECT DISTINCT article, plan_date FROM day_rows)
    QUALIFY gap_start <= gap_end
)
SELECT article, gap_start, gap_end, count(*)::INT AS missing_days,
    (count(*) FILTER (missing = last_day(missing)))::INT AS month_ends
FROM (SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY)) AS missing FROM gaps)
GROUP BY ALL
