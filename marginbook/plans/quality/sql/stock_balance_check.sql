-- uses: year_rows
WITH gaps AS (
    SELECT article, plan_month, stock * unit_cost * 0.01 AS tolerance,
        CASE WHEN has_stock AND regexp_matches(stock_ff_text, '[0-9]')
                AND regexp_matches(stock_wb_transit_text, '[0-9]')
            THEN abs(stock - (stock_ff + stock_wb_transit)) END AS in_stock,
        CASE WHEN has_stock AND regexp_matches(money_in_goods_text, '[0-9]')
                AND regexp_matches(unit_cost_text, '[0-9]')
            THEN abs(money_in_goods - stock * unit_cost) END AS in_money
    FROM year_rows
)
SELECT article, plan_month,
    count(in_stock) AS stock_checked,
    count(*) FILTER (in_stock > 0) AS stock_failed,
    coalesce(sum(in_stock), 0)::DOUBLE AS stock_gap,
    count(in_money) AS money_checked,
    count(*) FILTER (in_money > tolerance) AS money_failed,
    coalesce(sum(in_money) FILTER (in_money > tolerance), 0)::DOUBLE AS money_gap
FROM gaps GROUP BY article, plan_month HAVING stock_failed + money_failed > 0
