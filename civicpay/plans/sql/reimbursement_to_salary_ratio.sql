WITH single AS (
  SELECT name, department, MAX(annual_salary) AS annual_salary
  FROM roster
  WHERE name IS NOT NULL AND department IS NOT NULL
    AND annual_salary IS NOT NULL AND NOT isnan(annual_salary) AND annual_salary > 0
  GROUP BY name, department
  HAVING COUNT(*) = 1
),
totals AS (
  SELECT vendor_name, department, SUM(COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0)) AS total_amount
  FROM reimbursement_docs
  WHERE vendor_name IS NOT NULL AND department IS NOT NULL
  GROUP BY vendor_name, department
)
SELECT s.name, s.department, s.annual_salary, t.total_amount, t.total_amount / s.annual_salary AS ratio
FROM single s JOIN totals t ON s.name = t.vendor_name AND s.department = t.department
