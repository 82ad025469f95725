WITH means AS (
  SELECT department, AVG(CASE WHEN isnan(hourly_rate) THEN NULL ELSE hourly_rate END) AS hourly_rate
  FROM roster WHERE department IS NOT NULL GROUP BY department
)
SELECT department, hourly_rate FROM means
WHERE hourly_rate = (SELECT MAX(hourly_rate) FROM means)
ORDER BY department
