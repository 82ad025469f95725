WITH per_name AS (
  SELECT name, MIN(department) AS department
  FROM roster WHERE name IS NOT NULL GROUP BY name
  HAVING COUNT(DISTINCT department) = 1
)
SELECT d._row_id, d.vendor_name, p.department
FROM reimbursement_docs d JOIN per_name p ON d.vendor_name = p.name
WHERE d.department IS NULL
