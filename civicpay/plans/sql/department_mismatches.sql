WITH per_name AS (
  SELECT name,
         list_sort(COALESCE(list_distinct(list(department) FILTER (WHERE department IS NOT NULL)), [])) AS roster_departments
  FROM roster WHERE name IS NOT NULL GROUP BY name
)
SELECT d._row_id, d.vendor_name, d.department, p.roster_departments
FROM reimbursement_docs d JOIN per_name p ON d.vendor_name = p.name
WHERE d.department IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.name = d.vendor_name AND r.department = d.department)
