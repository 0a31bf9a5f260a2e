-- uses: order_days
WITH RECURSIVE clipping AS (
    SELECT article, count(*) AS days, 0 AS rounds, list(orders::DOUBLE) AS kept
    FROM order_days GROUP BY article
    UNION ALL
    SELECT article, days, rounds + 1, remaining
    FROM (
        SELECT *, [value FOR value IN kept IF abs(value - mean) <= 3 * spread + 1e-6] AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS spread FROM clipping))
    WHERE len(remaining) < len(kept)
)
SELECT article, days::INT AS days, len(kept)::INT AS days_kept, rounds,
    list_avg(kept) AS baseline, list_stddev_pop(kept) AS spread
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY article)
