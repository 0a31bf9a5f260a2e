-- Each article's last past day with a stock figure, and that day's values.
-- uses: day_rows
SELECT article, plan_date AS stock_date, sum(stock) AS stock, sum(money_in_goods) AS money_in_goods
FROM day_rows WHERE plan_date < DATE '2025-10-16'
GROUP BY article, plan_date HAVING bool_or(has_stock)
QUALIFY plan_date = max(plan_date) OVER (PARTITION BY article)
