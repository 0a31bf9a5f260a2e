-- The requests that name a year and a day.
SELECT * FROM report_runs WHERE report_year IS NOT NULL AND as_of IS NOT NULL
