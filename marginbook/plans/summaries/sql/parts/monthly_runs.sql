-- The monthly summary of each run, straight from the plan's rows.
-- uses: runs, typed
WITH months AS (
    SELECT run_id, article, plan_month,
        last_day(make_date(report_year, plan_month, 1)) AS end_of_month,
        day(as_of - 1) / day(last_day(as_of)) AS elapsed,
        sum(margin_plan)::DOUBLE AS mp,
        sum(margin_forecast)::DOUBLE AS mf,
        sum(revenue_plan)::DOUBLE AS rp,
        sum(revenue_fact)::DOUBLE AS ra,
        sum(orders_fact * buyout * 0.01)::DOUBLE AS rf,
        sum(sales_units)::DOUBLE AS units,
        sum(ads_plan)::DOUBLE AS ap,
        sum(ads_fact)::DOUBLE AS af,
        (sum(stock_ff) FILTER (plan_date = as_of - 1))::DOUBLE AS ff,
        (sum(stock_wb_transit) FILTER (plan_date = as_of - 1))::DOUBLE AS wb,
        (sum(money_in_goods) FILTER (plan_date = as_of - 1))::DOUBLE AS closing_money,
        avg(stock) FILTER (stock > 0) AS mean_stock,
        avg(money_in_goods) FILTER (money_in_goods > 0) AS mean_money,
        avg(sales_units) FILTER (sales_units > 0) AS mean_units,
        avg(buyout) FILTER (buyout > 0) AS mean_buyout,
        coalesce(sum(unit_cost * stock) / nullif(sum(stock), 0), 0) AS mean_cost
    FROM typed JOIN runs ON plan_year = report_year
    WHERE plan_month BETWEEN 1 AND 12
    GROUP BY run_id, report_year, as_of, article, plan_month
)
SELECT run_id, article, plan_month, end_of_month, subject,
    mp AS margin_plan, mf AS margin_forecast, mp * elapsed AS runrate,
    if(mp > 0, elapsed, 0) AS percent_plan,
    if(mp > 0, mf / mp, 0) AS percent_fact,
    if(mf > 0, runrate / mf, 0) AS tempo,
    if(rp > 0, mp / rp, 0) AS margin_rate_plan,
    if(rf > 0, mf / rf, 0) AS margin_rate_forecast,
    if(rf > 0, mp / rf, 0) AS roi_plan,
    margin_rate_forecast AS roi_fact,
    if(rp > 0, (mp + ap) / rp, 0) AS margin_before_drr_plan,
    if(rf > 0, (mf + af) / rf, 0) AS margin_before_drr_fact,
    roi_plan + if(units > 0, mean_stock / units, 0) AS roi_before_drr_plan,
    roi_fact + if(units > 0, mean_stock / units, 0) AS roi_before_drr_fact,
    if(rp > 0, ap / rp, 0) AS drr_plan,
    if(rf > 0, af / rf, 0) AS drr_fact,
    if(units > 0, mean_stock / units, 0) AS turnover_avg_days,
    if(units > 0, wb / units, 0) AS turnover,
    if(units > 0, (ff + wb) / units, 0) AS turnover_mp,
    mean_stock AS ostatok_avg_days, ff + wb AS ostatok, wb AS ostatok_wb_v_puti, ff AS ostatok_ff,
    mean_units AS sales_avg_days, units AS sales,
    mean_money AS money_in_goods_avg_days, closing_money AS money_in_goods_end_month,
    if(mean_money > 0, 12 * mf / mean_money, 0) AS gm_roi_year,
    gm_roi_year / 12 AS gm_roi,
    if(units > 0, rf / units, 0) AS avg_check,
    mean_cost AS sebes_1, mean_buyout AS buyout, NULL::DOUBLE AS sebes_2,
    rp AS revenue_plan, rp * elapsed AS runrate_2, rf AS revenue_forecast, ra AS revenue_fact,
    if(rp > 0, elapsed, 0) AS percent_plan_2,
    if(rp > 0, rf / rp, 0) AS percent_fact_2,
    if(rp > 0, rf / runrate_2, 0) AS tempo_2
FROM months LEFT JOIN product_directory USING (article)
