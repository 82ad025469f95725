SELECT strftime(CAST(CAST(payment_date AS TIMESTAMP) AS DATE), '%Y-%m') AS month, COUNT(*) AS payments, SUM(COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0)) AS total_amount
FROM reimbursement_docs
WHERE payment_date IS NOT NULL AND payment_date <> ''
GROUP BY 1
ORDER BY month
