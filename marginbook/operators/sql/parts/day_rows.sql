-- The rows that name an article and a day.
-- uses: amounts
SELECT * FROM amounts WHERE article IS NOT NULL AND plan_date IS NOT NULL
