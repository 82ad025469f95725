WITH employees AS (
  SELECT DISTINCT lower(trim(name)) AS employee, department
  FROM roster WHERE name IS NOT NULL AND department IS NOT NULL
), names AS (
  SELECT employee, count(*) AS employees, min(department) AS department FROM employees GROUP BY 1
)
SELECT _row_id,
       CASE WHEN e.employee IS NOT NULL THEN 'department' WHEN n.employees = 1 THEN 'name'
            WHEN n.employees > 1 THEN 'ambiguous' ELSE 'none' END AS match,
       CASE WHEN e.employee IS NOT NULL OR n.employees = 1 THEN n.employee END AS employee,
       CASE WHEN e.employee IS NOT NULL THEN e.department WHEN n.employees = 1 THEN n.department END AS department
FROM reimbursement_docs d
LEFT JOIN employees e ON e.employee = lower(trim(d.vendor_name)) AND e.department = d.department
LEFT JOIN names n ON n.employee = lower(trim(d.vendor_name))
