WITH lines AS (SELECT name, department, COUNT(*) AS roster_lines FROM roster GROUP BY name, department),
docs AS (SELECT vendor_name, department, COUNT(*) AS documents FROM reimbursement_docs GROUP BY vendor_name, department)
SELECT l.name, l.department, l.roster_lines, d.documents, l.roster_lines * d.documents AS joined_rows
FROM lines l JOIN docs d
  ON l.name IS NOT DISTINCT FROM d.vendor_name AND l.department IS NOT DISTINCT FROM d.department
ORDER BY joined_rows DESC, name NULLS LAST, department NULLS LAST
