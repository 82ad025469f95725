WITH heads AS (
  SELECT department, COUNT(*) AS headcount FROM roster WHERE department IS NOT NULL GROUP BY department
),
paid AS (
  SELECT department, SUM(COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0)) AS total_amount
  FROM reimbursement_docs WHERE department IS NOT NULL GROUP BY department
)
SELECT h.department, h.headcount, p.total_amount, p.total_amount / h.headcount AS per_head
FROM heads h JOIN paid p ON h.department = p.department
ORDER BY per_head DESC, department
