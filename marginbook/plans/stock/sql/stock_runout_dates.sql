-- uses: day_rows, last_stock
WITH needs AS (
    SELECT article, plan_date,
        sum(greatest(sum(sales_units), 0)) OVER (PARTITION BY article ORDER BY plan_date) AS needed
    FROM day_rows WHERE plan_date >= DATE '2025-10-16' GROUP BY article, plan_date
)
SELECT article, stock_date, stock::DOUBLE AS stock, max(needed)::DOUBLE AS units_needed,
    min(plan_date) FILTER (needed > stock) AS runout_date,
    (runout_date - DATE '2025-10-16')::INT AS days_of_cover,
    greatest(max(needed) - stock, 0)::DOUBLE AS shortfall
FROM last_stock JOIN needs USING (article) GROUP BY article, stock_date, last_stock.stock
