WITH docs AS (
  SELECT * FROM reimbursement_docs
  QUALIFY row_number() OVER (PARTITION BY voucher_number, amount, payment_date, vendor_name, description, department
                             ORDER BY _row_id) = 1
), spent AS (
  SELECT date_trunc('month', CAST(payment_date AS TIMESTAMP)) AS month, department,
         sum(CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN 0 ELSE coalesce(CAST(amount AS DOUBLE), 0) END) AS reimbursed
  FROM docs WHERE payment_date <> '' GROUP BY 1, 2
), months AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('month', min(snapshot_date)) FROM roster_snapshots)::TIMESTAMP,
    greatest((SELECT date_trunc('month', max(snapshot_date)) FROM roster_snapshots), (SELECT max(month) FROM spent))::TIMESTAMP,
    INTERVAL 1 MONTH)) AS month
), served AS (
  SELECT month, (SELECT max(snapshot_date) FROM roster_snapshots
                 WHERE snapshot_date < m.month + INTERVAL 1 MONTH) AS snapshot_date
  FROM months m
), payroll AS (
  SELECT month, department, count(*) AS lines,
         sum(coalesce(CASE WHEN NOT isnan(annual_salary) THEN annual_salary / 12 END,
                      CASE WHEN NOT isnan(typical_hours * hourly_rate) THEN typical_hours * hourly_rate * 52 / 12 END, 0)) AS pay
  FROM served JOIN roster_snapshots USING (snapshot_date) WHERE department IS NOT NULL GROUP BY 1, 2
), paid AS (
  SELECT s.* FROM spent s JOIN months USING (month) WHERE department IS NOT NULL
)
SELECT strftime(month, '%Y-%m') AS month, department, coalesce(lines, 0) AS lines, coalesce(pay, 0) AS pay,
       coalesce(reimbursed, 0) AS reimbursed, coalesce(pay, 0) + coalesce(reimbursed, 0) AS total
FROM payroll FULL JOIN paid USING (month, department)
