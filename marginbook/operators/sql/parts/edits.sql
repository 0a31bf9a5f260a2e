-- The plan changes that can be applied.
-- uses: dated_changes
SELECT * FROM dated_changes
WHERE op IN ('upsert', 'delete') AND article IS NOT NULL AND plan_date IS NOT NULL
