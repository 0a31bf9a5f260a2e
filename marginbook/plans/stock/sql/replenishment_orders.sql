-- uses: supply_entries as chosen_entries, settled_counts
WITH days AS (
    SELECT article, ahead, max(unit_cost) AS cost,
        greatest((min(sales_units)::DECIMAL(24, 4) + max(sales_units)) * 0.5, 0) AS units
    FROM chosen_entries GROUP BY article, ahead
), needs AS (
    SELECT article, sum(units) FILTER (ahead >= 0) AS needed,
        sum(if(ahead BETWEEN 0 AND 13, units, 0)) AS needed_soon,
        coalesce(stddev_pop(units) FILTER (ahead < 0 AND stock > 0), 0) AS scatter,
        arg_max(cost, ahead) FILTER (ahead < 0 AND cost > 0) AS last_cost,
        max(plan_date) FILTER (ahead < 0) AS stock_date
    FROM days LEFT JOIN settled_counts USING (article, ahead) GROUP BY article
)
SELECT article, stock_date, stock::DOUBLE AS stock, needed::DOUBLE AS demand,
    ceil(1.65 * scatter * sqrt(35))::BIGINT AS safety_stock,
    greatest(ceil(needed + safety_stock - stock), 0)::BIGINT AS order_units,
    order_units * last_cost::DOUBLE AS order_cost,
    if(stock_ff + stock_wb_transit IS NULL, 0,
        greatest(least(floor(stock_ff), ceil(needed_soon - stock_wb_transit)), 0))
        ::BIGINT AS transfer_units,
    disputed
FROM needs JOIN settled_counts USING (article)
WHERE plan_date = stock_date AND ahead >= -7 AND needed > 0 AND order_units + transfer_units > 0
