SELECT vendor_name, department, COUNT(*) AS payments,
       MIN(CAST(TRY_CAST(NULLIF(payment_date, '') AS TIMESTAMP) AS DATE)) AS first_payment,
       MAX(CAST(TRY_CAST(NULLIF(payment_date, '') AS TIMESTAMP) AS DATE)) AS last_payment
FROM reimbursement_docs
WHERE vendor_name IS NOT NULL
GROUP BY vendor_name, department
