-- uses: typed
SELECT article, plan_date, plan_year, plan_month,
    isoyear(plan_date)::INT AS iso_year, week(plan_date)::INT AS iso_week,
    last_day(plan_date) AS month_end,
    margin_plan, margin_forecast, revenue_plan, revenue_fact, orders_fact, sales_units,
    COLUMNS(['run_rate', 'margin_month_fact', 'buyout', 'ads_plan', 'ads_fact', 'money_in_goods',
        'stock', 'stock_ff', 'stock_wb_transit', 'unit_cost', 'cash_in_plan'])::DECIMAL(18, 4),
    (date_text IS NOT NULL AND plan_date IS NULL)::INT + len([
        rest FOR rest IN [
            rtrim(regexp_replace(replace(cell, ',', '.'), '[^0-9.]', '', 'g'), '.')
            FOR cell IN cells]
        IF rest <> '' AND try_cast(rest AS DECIMAL(18, 4)) IS NULL])::INT AS unreadable_cells
FROM (SELECT *, list_value(*COLUMNS('^[^d].*_text$')) AS cells FROM typed)
