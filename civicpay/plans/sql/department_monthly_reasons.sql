SELECT strftime(CAST(CAST(payment_date AS TIMESTAMP) AS DATE), '%Y-%m') AS month, department, description, COUNT(*) AS count
FROM reimbursement_docs
WHERE payment_date IS NOT NULL AND payment_date <> ''
  AND department IS NOT NULL AND description IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY month, department, count DESC, description
