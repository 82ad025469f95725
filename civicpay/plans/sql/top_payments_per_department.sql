SELECT department, rank, _row_id, vendor_name, amount
FROM (
  SELECT department, _row_id, vendor_name, COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0) AS amount,
         CAST(ROW_NUMBER() OVER (PARTITION BY department ORDER BY COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0) DESC, _row_id) AS INTEGER) AS rank
  FROM reimbursement_docs
  WHERE department IS NOT NULL
) t
WHERE rank <= 3
