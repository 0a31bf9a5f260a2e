-- Each plan change once, with the day that it names.
SELECT DISTINCT *,
    CASE WHEN date_text SIMILAR TO '\d\d?\.\d\d?\.\d{4}' AND date_text NOT LIKE '%.0000'
        THEN try_strptime(date_text, '%d.%m.%Y')::DATE END AS plan_date
FROM plan_changes
