-- The source plan with the day that each row names.
SELECT *,
    CASE WHEN date_text SIMILAR TO '\d\d?\.\d\d?\.\d{4}' AND date_text NOT LIKE '%.0000'
        THEN try_strptime(date_text, '%d.%m.%Y')::DATE END AS plan_date
FROM sales_plan
