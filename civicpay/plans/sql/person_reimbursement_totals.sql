SELECT d.vendor_name AS name, d.department, COUNT(*) AS payments, SUM(COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0)) AS total_amount
FROM reimbursement_docs d
WHERE d.vendor_name IS NOT NULL AND d.department IS NOT NULL
  AND EXISTS (SELECT 1 FROM roster r WHERE r.name = d.vendor_name AND r.department = d.department)
GROUP BY d.vendor_name, d.department
ORDER BY name, department
