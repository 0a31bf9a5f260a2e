-- The weekly summary of each run, with weeks and month plans summed separately from the rows.
-- uses: runs, weekly_rows
WITH weeks AS (
    SELECT plan_year, week, article, min(month) AS month,
        sum(margin_plan)::DOUBLE AS mp,
        sum(margin_forecast)::DOUBLE AS mf,
        sum(run_rate)::DOUBLE AS due,
        sum(margin_month_fact)::DOUBLE AS mc,
        sum(revenue_plan)::DOUBLE AS rp,
        sum(revenue_fact)::DOUBLE AS ra,
        sum(orders_fact * buyout * 0.01)::DOUBLE AS rf,
        sum(sales_units)::DOUBLE AS units,
        sum(ads_plan)::DOUBLE AS ap,
        sum(ads_fact)::DOUBLE AS af,
        sum(stock)::DOUBLE AS all_stock,
        sum(stock_ff)::DOUBLE AS ff,
        sum(stock_wb_transit)::DOUBLE AS wb,
        sum(money_in_goods)::DOUBLE AS all_money,
        (sum(cash_in_plan) FILTER (day(plan_date + 1) = 1))::DOUBLE AS cash,
        avg(stock) FILTER (stock <> 0) AS mean_stock,
        avg(money_in_goods) FILTER (money_in_goods <> 0) AS mean_money,
        avg(sales_units) FILTER (sales_units <> 0) AS mean_units,
        avg(buyout) FILTER (buyout <> 0) AS mean_buyout,
        coalesce(sum(unit_cost * stock) / nullif(sum(stock), 0), 0) AS mean_cost
    FROM weekly_rows GROUP BY plan_year, week, article
), month_plans AS (
    SELECT plan_year, article, month, sum(margin_plan)::DOUBLE AS mm,
        sum(revenue_plan)::DOUBLE AS rm
    FROM weekly_rows GROUP BY ALL
)
SELECT run_id, plan_year, week, article,
    mp AS margin_plan, mf AS margin_forecast, due AS runrate, mc AS margin_cum_total,
    if(mm > 0, due / mm, 0) AS percent_plan,
    if(mm > 0, mc / mm, 0) AS percent_fact,
    if(due > 0, mc / due, 0) AS tempo,
    if(rp > 0, mp / rp, 0) AS margin_rate_plan,
    if(ra > 0, mc / ra, 0) AS margin_rate_fact,
    if(rp > 0, (mp + ap) / rp, 0) AS margin_before_drr_plan,
    if(ra > 0, (mc + af) / ra, 0) AS margin_before_drr_fact,
    if(rp > 0, ap / rp, 0) AS drr_plan_pct,
    if(ra > 0, af / ra, 0) AS drr_fact_pct,
    if(units > 0, mean_stock / units, 0) AS turnover_avg_days,
    if(units > 0, wb / units, 0) AS turnover,
    if(units > 0, (ff + wb) / units, 0) AS turnover_mp,
    mean_stock AS ostatok_avg_days, all_stock AS ostatok, wb AS ostatok_wb_v_puti, ff AS ostatok_ff,
    mean_units AS sales_avg_days, units AS sales,
    mean_money AS money_in_goods_avg_days, all_money AS money_in_goods,
    if(mean_money > 0, 12 * mf / mean_money, 0) AS roi_year,
    roi_year / 12 AS roi,
    if(units > 0, rf / units, 0) AS avg_check,
    mean_cost AS sebes_1, mean_buyout AS buyout_pct, rp AS revenue_plan, rf AS revenue_forecast,
    rp * CASE sign(month - month(as_of))
        WHEN -1 THEN 1 WHEN 0 THEN day(as_of) / day(last_day(as_of)) ELSE 0 END AS runrate_2,
    rf AS revenue_cum_total, ra AS revenue_fact,
    if(rm > 0, runrate_2 / rm, 0) AS percent_plan_2,
    if(rm > 0, rf / rm, 0) AS percent_fact_2,
    if(runrate_2 > 0, rf / runrate_2, 0) AS tempo_2,
    cash AS prihod_rs_plan
FROM weeks LEFT JOIN month_plans USING (plan_year, article, month)
JOIN runs ON plan_year = report_year
