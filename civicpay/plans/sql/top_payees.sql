SELECT vendor_name, department, COUNT(*) AS payments, SUM(COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0)) AS total_amount
FROM reimbursement_docs
WHERE vendor_name IS NOT NULL
GROUP BY vendor_name, department
ORDER BY total_amount DESC, vendor_name, department NULLS LAST
LIMIT 20
