-- The rows booked to a month of 2025.
-- uses: amounts
SELECT * FROM amounts WHERE plan_year = 2025 AND plan_month BETWEEN 1 AND 12
