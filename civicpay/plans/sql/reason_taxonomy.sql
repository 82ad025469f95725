WITH spellings AS (
  SELECT description, COUNT(*) AS docs,
         regexp_replace(lower(regexp_replace(description, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')),
                        '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS reason_key
  FROM reimbursement_docs
  WHERE description IS NOT NULL
  GROUP BY description
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY reason_key ORDER BY docs DESC, description) AS rk
  FROM spellings
)
SELECT reason_key,
       max(CASE WHEN rk = 1 THEN description END) AS reason,
       COUNT(*) AS spellings,
       SUM(docs) AS documents
FROM ranked
GROUP BY reason_key
ORDER BY documents DESC, reason_key
