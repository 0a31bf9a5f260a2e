-- The plan that a statement reports on, unless another is put in its place.
SELECT * FROM sales_plan
