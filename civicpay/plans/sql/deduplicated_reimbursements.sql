SELECT _row_id, voucher_number, amount, payment_date, vendor_name, description, department, loaded_at
FROM (
  SELECT *, ROW_NUMBER() OVER (
           PARTITION BY voucher_number, amount, payment_date, vendor_name, description, department
           ORDER BY _row_id) AS n
  FROM reimbursement_docs
) t
WHERE n = 1
