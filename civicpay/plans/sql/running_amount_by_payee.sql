SELECT _row_id, vendor_name, department, COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0) AS amount,
       SUM(COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0)) OVER (PARTITION BY vendor_name, department
                     ORDER BY CAST(payment_date AS TIMESTAMP), _row_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM reimbursement_docs
WHERE vendor_name IS NOT NULL AND payment_date IS NOT NULL AND payment_date <> ''
