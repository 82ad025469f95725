SELECT d._row_id, d.vendor_name, d.department
FROM reimbursement_docs d
WHERE NOT EXISTS (
  SELECT 1 FROM roster r
  WHERE r.name IS NOT DISTINCT FROM d.vendor_name AND r.department IS NOT DISTINCT FROM d.department)
