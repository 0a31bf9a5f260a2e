-- The single run of the default period.
SELECT 0 AS run_id, 2025 AS report_year, DATE '2025-10-16' AS as_of
