WITH loads AS (
  SELECT DISTINCT snapshot_date FROM roster_snapshots
), listed AS (
  SELECT DISTINCT name, snapshot_date FROM roster_snapshots WHERE name IS NOT NULL
), paid AS (
  SELECT _row_id, vendor_name, CAST(CAST(payment_date AS TIMESTAMP) AS DATE) AS payment_day
  FROM reimbursement_docs WHERE payment_date <> ''
), dated AS (
  SELECT p.*, (SELECT max(snapshot_date) FROM loads WHERE snapshot_date <= payment_day) AS snapshot_date
  FROM paid p
)
SELECT _row_id, vendor_name, payment_day, d.snapshot_date,
       max(l.snapshot_date) FILTER (WHERE l.snapshot_date < d.snapshot_date) AS last_listed,
       min(l.snapshot_date) FILTER (WHERE l.snapshot_date > d.snapshot_date) AS next_listed
FROM dated d JOIN listed l ON l.name = d.vendor_name
WHERE d.snapshot_date IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (WHERE l.snapshot_date = d.snapshot_date) = 0
