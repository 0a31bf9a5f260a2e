-- Each version of the catch-all code is a group of its own, and so its own median.
-- uses: dated_plan, article_spelling_matches, current_codes
WITH mended AS (
    SELECT article, matched_article FROM article_spelling_matches
    WHERE candidates = 1 AND NOT EXISTS (
        FROM article_renames WHERE old_article = article OR new_article = article)
), readings AS (
    SELECT coalesce(matched_article, article) AS article, plan_date,
        margin_plan, margin_forecast, revenue_plan, revenue_fact, orders_fact, sales_units,
        try_cast(
            rtrim(regexp_replace(replace(COLUMNS('^([^d].*)_text$'), ',', '.'),
            '[^0-9.]', '', 'g'), '.')
            AS DECIMAL(18, 4)) AS '\1'
    FROM dated_plan LEFT JOIN mended USING (article)
    WHERE dated_plan.article <> '' AND plan_date IS NOT NULL
), versions AS (
    SELECT *, count(*) AS copies FROM readings GROUP BY ALL
), code_days AS (
    SELECT article, plan_date, sum(copies) AS copies, count(*) > 1 AS disputed,
        median(COLUMNS(* EXCLUDE (article, plan_date, copies, part))::DECIMAL(24, 5))
    FROM (
        SELECT *, if(article = 'АССОРТИ-00/микс', row_number() OVER (), 0) AS part FROM versions)
    GROUP BY article, plan_date, part
)
SELECT coalesce(code, article) AS current_article, plan_date,
    sum(copies)::BIGINT AS source_rows, bool_or(disputed) AS disputed,
    sum(COLUMNS(['margin_plan', 'margin_forecast', 'revenue_plan', 'revenue_fact', 'orders_fact',
        'sales_units', 'run_rate', 'margin_month_fact']))::DOUBLE,
    avg(buyout) FILTER (buyout > 0)::DOUBLE AS buyout,
    sum(COLUMNS(['ads_plan', 'ads_fact', 'money_in_goods', 'stock', 'stock_ff',
        'stock_wb_transit']))::DOUBLE,
    avg(unit_cost) FILTER (unit_cost > 0)::DOUBLE AS unit_cost,
    sum(cash_in_plan)::DOUBLE AS cash_in_plan
FROM code_days LEFT JOIN current_codes USING (article) GROUP BY 1, 2
