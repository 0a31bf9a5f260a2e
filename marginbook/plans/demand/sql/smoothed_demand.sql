-- The series is folded into a pair of the level and the sum of squared errors.
-- uses: order_days
WITH fits AS (
    SELECT *, list_reduce(series, lambda fit, day: [
        fit[1] + alpha * (day[1] - fit[1]), fit[2] + (day[1] - fit[1]) ** 2]) AS fitted
    FROM (
        SELECT article, count(*)::INT AS days, max(plan_date) AS last_date,
            list([orders::DOUBLE, 0] ORDER BY plan_date) AS series,
            unnest(range(1, 10)) / 10 AS alpha
        FROM order_days GROUP BY article HAVING days >= 14)
    QUALIFY fitted[2] <= min(fitted[2]) OVER (PARTITION BY article) * (1 + 1e-9)
)
SELECT article, days, last_date, alpha, fitted[1] AS level, sqrt(fitted[2] / (days - 1)) AS rmse
FROM fits QUALIFY alpha = min(alpha) OVER (PARTITION BY article)
