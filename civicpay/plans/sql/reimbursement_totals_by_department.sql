SELECT department, COUNT(*) AS payments, SUM(COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0)) AS total_amount
FROM reimbursement_docs
WHERE department IS NOT NULL
GROUP BY department
ORDER BY total_amount DESC, department
