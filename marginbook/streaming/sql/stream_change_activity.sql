-- uses: dated_changes
SELECT date_trunc('hour', changed_at) AS hour_start, op, count(*) AS changes,
    count(*) FILTER (delay > 3600) AS late, max(delay) AS max_delay_seconds,
    count(*) FILTER (article IS NULL OR plan_date IS NULL) AS unusable
FROM (SELECT *, floor(epoch(logged_at - changed_at))::BIGINT AS delay FROM dated_changes)
GROUP BY ALL
