WITH rows AS (
  SELECT _row_id, description,
         CASE WHEN isnan(CAST(amount AS DOUBLE)) THEN NULL ELSE CAST(amount AS DOUBLE) END AS amount
  FROM reimbursement_docs
  WHERE description IS NOT NULL
),
kept AS (SELECT * FROM rows WHERE amount IS NOT NULL),
medians AS (SELECT description, MEDIAN(amount) AS median FROM kept GROUP BY description)
SELECT k._row_id, k.description, k.amount, m.median, k.amount / m.median AS ratio
FROM kept k JOIN medians m ON k.description = m.description
WHERE m.median > 0 AND k.amount > 10 * m.median
