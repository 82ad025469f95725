WITH days AS (
  SELECT _row_id, loaded_at,
         CAST(TRY_CAST(NULLIF(payment_date, '') AS TIMESTAMP) AS DATE) AS payment_day
  FROM reimbursement_docs
)
SELECT _row_id, payment_day, loaded_at,
       CAST(CAST(loaded_at AS DATE) - payment_day AS INTEGER) AS lag_days
FROM days
WHERE payment_day IS NOT NULL AND loaded_at > CAST(payment_day + INTERVAL 90 DAY AS TIMESTAMP)
