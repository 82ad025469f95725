WITH monthly AS (
  SELECT department,
         strftime(CAST(CAST(payment_date AS TIMESTAMP) AS DATE), '%Y-%m') AS month,
         COUNT(*) AS payments,
         SUM(COALESCE(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END, 0.0)) AS total_amount
  FROM reimbursement_docs
  WHERE payment_date IS NOT NULL AND payment_date <> '' AND department IS NOT NULL
  GROUP BY 1, 2
)
SELECT a.department, a.month, a.payments, a.total_amount,
       (SELECT SUM(b.total_amount) FROM monthly b
         WHERE b.department = a.department
           AND CAST(substr(b.month, 1, 4) AS INTEGER) * 12 + CAST(substr(b.month, 6, 2) AS INTEGER)
               BETWEEN CAST(substr(a.month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.month, 6, 2) AS INTEGER) - 2
                   AND CAST(substr(a.month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.month, 6, 2) AS INTEGER)
       ) / 3.0 AS trailing_mean_amount
FROM monthly a
ORDER BY a.department, a.month
