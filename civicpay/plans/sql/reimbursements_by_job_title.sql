WITH docs AS (
  SELECT * FROM reimbursement_docs
  QUALIFY row_number() OVER (PARTITION BY voucher_number, amount, payment_date, vendor_name, description, department
                             ORDER BY _row_id) = 1
), paid AS (
  SELECT _row_id, lower(trim(vendor_name)) AS person, department,
         CAST(CAST(payment_date AS TIMESTAMP) AS DATE) AS payment_day,
         CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN 0 ELSE coalesce(CAST(amount AS DOUBLE), 0) END AS amount
  FROM docs WHERE payment_date <> ''
), titled AS (
  SELECT lower(trim(name)) AS person, department, snapshot_date, job_titles FROM roster_snapshots
  WHERE job_titles IS NOT NULL
), latest AS (
  SELECT p._row_id, p.person, p.amount, max(t.snapshot_date) AS snapshot_date, p.department
  FROM paid p LEFT JOIN titled t
    ON t.person = p.person AND t.department = p.department AND t.snapshot_date <= p.payment_day
  WHERE p.payment_day >= (SELECT min(snapshot_date) FROM roster_snapshots)
  GROUP BY ALL
), held AS (
  SELECT l._row_id, l.person, l.amount,
         CASE WHEN count(DISTINCT t.job_titles) = 1 THEN min(t.job_titles) END AS job_titles
  FROM latest l LEFT JOIN titled t USING (person, department, snapshot_date)
  GROUP BY ALL
)
SELECT job_titles, count(*) AS documents, count(DISTINCT person) AS payees, sum(amount) AS total_amount
FROM held GROUP BY 1
