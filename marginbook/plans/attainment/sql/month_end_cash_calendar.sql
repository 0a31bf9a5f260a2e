-- uses: amounts, subjects
WITH months AS (
    SELECT subject, last_day(plan_date) AS month_end,
        sum(cash_in_plan) FILTER (day(plan_date + 1) = 1) AS receipts, sum(ads_plan) AS spend,
        count(DISTINCT article) - count(DISTINCT article) FILTER (day(plan_date + 1) = 1) AS missing
    FROM amounts LEFT JOIN subjects USING (article) WHERE plan_date IS NOT NULL GROUP BY ALL
)
SELECT subject, month_end, receipts::DOUBLE AS cash_in, spend::DOUBLE AS ads_plan,
    (coalesce(receipts, 0) - spend)::DOUBLE AS net_cash,
    (sum(coalesce(receipts, 0) - spend) OVER (
        PARTITION BY subject, year(month_end) ORDER BY month_end))::DOUBLE AS balance,
    missing AS articles_missing
FROM months
