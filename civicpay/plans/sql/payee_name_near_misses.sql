WITH names AS (SELECT DISTINCT name AS roster_name FROM roster WHERE name IS NOT NULL),
payees AS (
  SELECT vendor_name, COUNT(*) AS documents FROM reimbursement_docs
  WHERE vendor_name IS NOT NULL GROUP BY vendor_name
),
unknown AS (SELECT * FROM payees p WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.roster_name = p.vendor_name))
SELECT u.vendor_name, n.roster_name, u.documents
FROM unknown u JOIN names n
  ON lower(regexp_replace(u.vendor_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(n.roster_name, '^\s+|\s+$', '', 'g'))
