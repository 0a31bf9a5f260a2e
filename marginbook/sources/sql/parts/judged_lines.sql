-- Every data line of the uploaded files, with its cells under the plan's names and its verdict.
WITH numbered AS (
    SELECT file_id, uploaded_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *,
            regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM plan_sheets)
), cut AS (
    SELECT *, CASE WHEN regexp_full_match(line || ';', '(("([^"]|"")*"|[^;"]*);)*') THEN [
        nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
        FOR cell IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;"]*);', 1)] END AS cells
    FROM numbered
), named AS (
    SELECT file_id, body.uploaded_at, body.line_no::INT AS line_no,
        len(body.cells) = len(head.cells) AS has_shape,
        body.cells[list_position(head.cells, 'артикул')] AS article,
        body.cells[list_position(head.cells, 'дата')] AS date_text,
        body.cells[list_position(head.cells, 'год')] AS plan_year,
        body.cells[list_position(head.cells, 'мес')] AS plan_month,
        body.cells[list_position(head.cells, 'МАРЖА ПЛАН, ₽')] AS margin_plan,
        body.cells[list_position(head.cells, 'МАРЖА ПРОГН, ₽')] AS margin_forecast,
        body.cells[list_position(head.cells, 'ВЫКУПЫ ОРГАНИКА ПЛАН, ₽')] AS revenue_plan,
        body.cells[list_position(head.cells, 'ВЫКУПЫ ОРГАНИКА ФАКТ, ₽')] AS revenue_fact,
        body.cells[list_position(head.cells, 'ЗАКАЗЫ ОРГАНИКА ФАКТ, ₽')] AS orders_fact,
        body.cells[list_position(head.cells, 'ВЫКУПЫ ОРГАНИКА ПРОГН, шт')] AS sales_units,
        body.cells[list_position(head.cells, 'RUN RATE')] AS run_rate_text,
        body.cells[list_position(head.cells, 'МАРЖА ЗА МЕСЯЦ ФАКТ, ₽')] AS margin_month_fact_text,
        body.cells[list_position(head.cells, 'ВЫКУП ПЛАН %')] AS buyout_text,
        body.cells[list_position(head.cells, 'РЕКЛАМА РАСХОДЫ ПЛАН, ₽')] AS ads_plan_text,
        body.cells[list_position(head.cells, 'РЕКЛАМА РАСХОДЫ ФАКТ, ₽')] AS ads_fact_text,
        body.cells[list_position(head.cells, 'ДЕНЕГ В ТОВАРЕ ПЛАН')] AS money_in_goods_text,
        body.cells[list_position(head.cells, 'остаток')] AS stock_text,
        body.cells[list_position(head.cells, 'ОСТАТОК ФФ')] AS stock_ff_text,
        body.cells[list_position(head.cells, 'ОСТАТОК WB + В ПУТИ')] AS stock_wb_transit_text,
        body.cells[list_position(head.cells, 'СЕБЕС ПЛАН')] AS unit_cost_text,
        body.cells[list_position(head.cells, 'ПРИХОД НА Р/С ПЛАН')] AS cash_in_plan_text
    FROM cut AS body JOIN cut AS head USING (file_id)
    WHERE head.line_no = 1 AND body.line_no > 1 AND body.line <> ''
)
SELECT * EXCLUDE (has_shape),
    CASE WHEN date_text SIMILAR TO '\d\d?\.\d\d?\.\d{4}' AND date_text NOT LIKE '%.0000'
        THEN try_strptime(date_text, '%d.%m.%Y')::DATE END AS plan_date,
    CASE
        WHEN has_shape IS NOT TRUE THEN 'bad_shape'
        WHEN article IS NULL OR plan_date IS NULL THEN 'bad_key'
        WHEN false IN [cell SIMILAR TO '\d{1,4}' FOR cell IN [plan_year, plan_month]]
            OR false IN [
                regexp_replace(cell, '[ \x{A0}]', '', 'g') SIMILAR TO '-?\d{1,14}([.,]\d{1,4})?'
                FOR cell IN [margin_plan, margin_forecast, revenue_plan, revenue_fact, orders_fact,
                    sales_units]]
            THEN 'bad_number'
        ELSE 'accepted'
    END AS verdict
FROM named
