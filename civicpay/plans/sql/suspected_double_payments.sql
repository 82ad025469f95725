WITH stored AS (
  SELECT min(_row_id) AS _row_id, voucher_number, amount, payment_date, vendor_name, description, department
  FROM reimbursement_docs GROUP BY ALL
), paid AS (
  SELECT _row_id, voucher_number, vendor_name, description, CAST(amount AS DOUBLE) AS amount,
         CAST(CAST(payment_date AS TIMESTAMP) AS DATE) AS payment_day
  FROM stored
  WHERE vendor_name IS NOT NULL AND description IS NOT NULL AND voucher_number IS NOT NULL
    AND payment_date <> '' AND lower(trim(amount)) <> 'nan' AND CAST(amount AS DOUBLE) > 0
)
SELECT b._row_id, b.vendor_name, b.description, b.amount, b.payment_day,
       arg_max(a._row_id, (a.payment_day, a._row_id)) AS earlier_row_id
FROM paid b JOIN paid a
  ON a.vendor_name = b.vendor_name AND a.description = b.description AND a.amount = b.amount
 AND a.voucher_number <> b.voucher_number
 AND (a.payment_day < b.payment_day OR (a.payment_day = b.payment_day AND a._row_id < b._row_id))
 AND b.payment_day - a.payment_day <= 30
GROUP BY ALL
