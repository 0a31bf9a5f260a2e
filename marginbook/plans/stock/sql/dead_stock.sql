-- uses: day_rows, last_stock, subjects
WITH ordering AS (
    SELECT article, max(plan_date) FILTER (orders > 0) AS last_order_date,
        (DATE '2025-10-16' - coalesce(last_order_date, min(plan_date)))::INT AS idle_days
    FROM (SELECT article, plan_date, sum(orders_fact) AS orders FROM day_rows GROUP BY ALL)
    WHERE plan_date < DATE '2025-10-16' GROUP BY article
)
SELECT article, subject, stock_date, stock::DOUBLE AS stock,
    money_in_goods::DOUBLE AS money_in_goods, last_order_date, idle_days
FROM last_stock JOIN ordering USING (article) LEFT JOIN subjects USING (article)
WHERE stock > 0 AND stock_date >= DATE '2025-10-09' AND idle_days > 30
