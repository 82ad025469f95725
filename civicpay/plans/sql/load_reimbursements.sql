SELECT _row_id, voucher_number, amount, payment_date, vendor_name AS name, description, department, loaded_at
FROM reimbursement_docs
