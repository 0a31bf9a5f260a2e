-- Plan rows as the weekly summary reads them: no signs, no commas and no nulls.
-- uses: typed
SELECT article, plan_year, plan_month, plan_date,
    week(plan_date)::INT AS week, month(plan_date) AS month,
    coalesce(abs(COLUMNS('^((?:margin|revenue|orders|sales)_(?:plan|forecast|fact|units))$')), 0)
        AS '\1',
    coalesce(try_cast(regexp_replace(COLUMNS('^([^d].*)_text$'), '[^0-9.]', '', 'g')
        AS DECIMAL(18, 4)), 0)::DECIMAL(24, 4) AS '\1'
FROM typed
