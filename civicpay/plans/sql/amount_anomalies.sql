SELECT _row_id, kind, amount FROM (
  SELECT _row_id, amount,
         CASE WHEN amount IS NULL THEN 'missing'
              WHEN lower(trim(amount)) = 'nan' THEN 'nan'
              WHEN NOT regexp_matches(trim(amount), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'unreadable'
              WHEN CAST(trim(amount) AS DOUBLE) = 0 THEN 'zero'
              WHEN CAST(trim(amount) AS DOUBLE) < 0 THEN 'negative'
         END AS kind
  FROM reimbursement_docs
) t
WHERE kind IS NOT NULL
