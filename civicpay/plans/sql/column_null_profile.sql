SELECT 'roster' AS table_name, 'name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE name IS NULL) AS nulls FROM roster
UNION ALL
SELECT 'roster' AS table_name, 'job_titles' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE job_titles IS NULL) AS nulls FROM roster
UNION ALL
SELECT 'roster' AS table_name, 'department' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE department IS NULL) AS nulls FROM roster
UNION ALL
SELECT 'roster' AS table_name, 'full_or_part_time' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE full_or_part_time IS NULL) AS nulls FROM roster
UNION ALL
SELECT 'roster' AS table_name, 'salary_or_hourly' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE salary_or_hourly IS NULL) AS nulls FROM roster
UNION ALL
SELECT 'roster' AS table_name, 'typical_hours' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE typical_hours IS NULL OR isnan(typical_hours)) AS nulls FROM roster
UNION ALL
SELECT 'roster' AS table_name, 'annual_salary' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE annual_salary IS NULL OR isnan(annual_salary)) AS nulls FROM roster
UNION ALL
SELECT 'roster' AS table_name, 'hourly_rate' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE hourly_rate IS NULL OR isnan(hourly_rate)) AS nulls FROM roster
UNION ALL
SELECT 'reimbursement_docs' AS table_name, '_row_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE _row_id IS NULL) AS nulls FROM reimbursement_docs
UNION ALL
SELECT 'reimbursement_docs' AS table_name, 'voucher_number' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE voucher_number IS NULL) AS nulls FROM reimbursement_docs
UNION ALL
SELECT 'reimbursement_docs' AS table_name, 'amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE amount IS NULL) AS nulls FROM reimbursement_docs
UNION ALL
SELECT 'reimbursement_docs' AS table_name, 'payment_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE payment_date IS NULL) AS nulls FROM reimbursement_docs
UNION ALL
SELECT 'reimbursement_docs' AS table_name, 'vendor_name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE vendor_name IS NULL) AS nulls FROM reimbursement_docs
UNION ALL
SELECT 'reimbursement_docs' AS table_name, 'description' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE description IS NULL) AS nulls FROM reimbursement_docs
UNION ALL
SELECT 'reimbursement_docs' AS table_name, 'department' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE department IS NULL) AS nulls FROM reimbursement_docs
UNION ALL
SELECT 'reimbursement_docs' AS table_name, 'loaded_at' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE loaded_at IS NULL) AS nulls FROM reimbursement_docs
