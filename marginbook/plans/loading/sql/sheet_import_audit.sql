-- uses: judged_lines
SELECT file_id, file_name, count(verdict) AS data_lines,
    count(*) FILTER (verdict = 'accepted') AS accepted,
    count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
    count(*) FILTER (verdict = 'bad_key') AS bad_key,
    count(*) FILTER (verdict = 'bad_number') AS bad_number
FROM plan_sheets LEFT JOIN judged_lines USING (file_id)
GROUP BY file_id, file_name
