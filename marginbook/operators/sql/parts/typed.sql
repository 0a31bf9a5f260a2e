-- Plan rows with their day and each typed measure read with decimal commas; 0 if unreadable.
-- uses: reported_plan
SELECT *,
    CASE WHEN date_text SIMILAR TO '\d\d?\.\d\d?\.\d{4}' AND date_text NOT LIKE '%.0000'
        THEN try_strptime(date_text, '%d.%m.%Y')::DATE END AS plan_date,
    coalesce(try_cast(
        rtrim(regexp_replace(replace(COLUMNS('^([^d].*)_text$'), ',', '.'),
        '[^0-9.]', '', 'g'), '.')
        AS DECIMAL(18, 4)), 0)::DECIMAL(24, 4) AS '\1'
FROM reported_plan
