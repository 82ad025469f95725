SELECT department, amount
FROM (
  SELECT _row_id,
         COALESCE(department, 'nan') AS department,
         COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0) AS amount
  FROM reimbursement_docs
) t
ORDER BY amount DESC, _row_id
LIMIT 20
