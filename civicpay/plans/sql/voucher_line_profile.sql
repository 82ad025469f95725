SELECT voucher_number, COUNT(*) AS lines, COUNT(DISTINCT vendor_name) AS payees,
       COUNT(DISTINCT department) AS departments
FROM reimbursement_docs
WHERE voucher_number IS NOT NULL
GROUP BY voucher_number
HAVING COUNT(*) >= 2
