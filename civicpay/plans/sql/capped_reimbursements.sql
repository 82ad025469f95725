SELECT * FROM reimbursement_docs ORDER BY _row_id LIMIT 20000
