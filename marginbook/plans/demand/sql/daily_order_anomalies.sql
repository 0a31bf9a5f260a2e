-- Two more decimal places keep the halving of both medians exact.
-- uses: order_days
WITH centred AS (
    SELECT *, median(orders::DECIMAL(38, 6)) OVER whole_month AS middle
    FROM order_days WINDOW whole_month AS (PARTITION BY article, last_day(plan_date))
    QUALIFY count(*) OVER whole_month >= 14
), measured AS (
    SELECT *, median(abs(orders - middle)) OVER (PARTITION BY article, last_day(plan_date)) AS unit
    FROM centred
)
SELECT article, plan_date, orders::DOUBLE AS orders, middle::DOUBLE AS median_orders,
    unit::DOUBLE AS deviation, (orders - middle)::DOUBLE / unit AS score
FROM measured WHERE unit > 0 AND abs(orders - middle) > 5 * unit
