WITH RECURSIVE names AS (
  SELECT DISTINCT vendor_name AS name FROM reimbursement_docs WHERE vendor_name IS NOT NULL
),
folded AS (
  SELECT name,
         lower(regexp_replace(name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS f
  FROM names
),
links AS (
  SELECT DISTINCT a.vendor_name AS a, b.vendor_name AS b
  FROM reimbursement_docs a
  JOIN reimbursement_docs b ON a.voucher_number = b.voucher_number
  WHERE a.vendor_name IS NOT NULL AND b.vendor_name IS NOT NULL AND a.vendor_name <> b.vendor_name
  UNION
  SELECT x.name, y.name FROM folded x JOIN folded y ON x.f = y.f AND x.name <> y.name
),
reach(name, other) AS (
  SELECT name, name FROM names
  UNION
  SELECT r.name, l.b FROM reach r JOIN links l ON l.a = r.other
),
labels AS (
  SELECT name, min(other) AS cluster FROM reach GROUP BY name
)
SELECT name AS vendor_name, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size
FROM labels
