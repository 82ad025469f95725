SELECT strftime(CAST(CAST(d.payment_date AS TIMESTAMP) AS DATE), '%Y-%m') AS month,
       d.description, COUNT(*) AS count
FROM roster r
JOIN reimbursement_docs d
  ON r.name IS NOT DISTINCT FROM d.vendor_name
 AND r.department IS NOT DISTINCT FROM d.department
WHERE d.payment_date IS NOT NULL AND d.payment_date <> '' AND d.description IS NOT NULL
GROUP BY 1, 2
HAVING month BETWEEN '2022-01' AND '2023-12'
ORDER BY month, count DESC, description
