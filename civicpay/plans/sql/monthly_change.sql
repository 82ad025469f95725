WITH monthly AS (
  SELECT strftime(CAST(CAST(d.payment_date AS TIMESTAMP) AS DATE), '%Y-%m') AS month, COUNT(*) AS rows
  FROM roster r
  JOIN reimbursement_docs d
    ON r.name IS NOT DISTINCT FROM d.vendor_name
   AND r.department IS NOT DISTINCT FROM d.department
  WHERE d.payment_date IS NOT NULL AND d.payment_date <> ''
  GROUP BY 1
)
SELECT month, rows, LAG(rows) OVER (ORDER BY month) AS previous_rows,
       rows - LAG(rows) OVER (ORDER BY month) AS change
FROM monthly
ORDER BY month
