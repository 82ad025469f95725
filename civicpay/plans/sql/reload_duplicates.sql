SELECT MIN(_row_id) AS first_row_id, COUNT(*) AS copies, MAX(loaded_at) AS last_loaded_at
FROM reimbursement_docs
GROUP BY voucher_number, amount, payment_date, vendor_name, description, department
HAVING COUNT(*) > 1
