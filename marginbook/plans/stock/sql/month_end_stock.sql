-- uses: day_rows
WITH months AS (
    SELECT article, last_day(plan_date) AS month_end, snapshot_date,
        snapshot_date < least(month_end, DATE '2025-10-15') AS is_stale,
        (sum(stock_ff) FILTER (plan_date = snapshot_date))::DOUBLE AS stock_ff,
        (sum(stock_wb_transit) FILTER (plan_date = snapshot_date))::DOUBLE AS stock_wb_transit,
        (sum(money_in_goods) FILTER (plan_date = snapshot_date))::DOUBLE AS money_in_goods,
        sum(sales_units)::DOUBLE AS sales
    FROM (
        SELECT *, max(plan_date) OVER (PARTITION BY article, last_day(plan_date)) AS snapshot_date
        FROM day_rows WHERE plan_date < DATE '2025-10-16')
    GROUP BY article, month_end, snapshot_date
)
SELECT *, if(sales > 0, stock_wb_transit / sales, 0) AS turnover,
    if(sales > 0, (stock_ff + stock_wb_transit) / sales, 0) AS turnover_mp
FROM months
