WITH joined AS (
  SELECT substr(payment_date, 1, 7) AS month, description, CAST(loaded_at AS DATE) AS load_date
  FROM roster r JOIN reimbursement_docs d
    ON r.name IS NOT DISTINCT FROM d.vendor_name AND r.department IS NOT DISTINCT FROM d.department
  WHERE payment_date <> '' AND description IS NOT NULL
)
SELECT month, description, load_date, count(*) AS added,
       CAST(sum(count(*)) OVER (PARTITION BY month, description ORDER BY load_date) AS BIGINT) AS count
FROM joined GROUP BY month, description, load_date
