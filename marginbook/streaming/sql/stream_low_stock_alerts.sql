-- uses: day_rows
WITH weeks AS (
    SELECT article, max(plan_date) AS stock_date,
        arg_max(held, plan_date) AS held, sum(sold) AS sold
    FROM (
        SELECT article, plan_date, sum(stock) AS held, sum(sales_units) AS sold FROM day_rows
        WHERE has_stock AND plan_date BETWEEN DATE '2025-10-09' AND DATE '2025-10-15' GROUP BY ALL)
    GROUP BY article
)
SELECT article, stock_date, held::DOUBLE AS stock, sold::DOUBLE AS week_units,
    7 * stock / week_units AS days_of_cover, if(held = 0, 'out', 'low') AS severity
FROM weeks WHERE held < 2 * sold
