-- Typed rows with null amounts as 0, and the revenue that their orders forecast.
-- uses: typed
SELECT * REPLACE (
        coalesce(margin_plan, 0) AS margin_plan,
        coalesce(margin_forecast, 0) AS margin_forecast,
        coalesce(revenue_plan, 0) AS revenue_plan,
        coalesce(revenue_fact, 0) AS revenue_fact,
        coalesce(orders_fact, 0) AS orders_fact,
        coalesce(sales_units, 0) AS sales_units),
    coalesce(orders_fact * buyout * 0.01, 0) AS revenue_forecast,
    coalesce(regexp_matches(stock_text, '[0-9]'), false) AS has_stock
FROM typed
