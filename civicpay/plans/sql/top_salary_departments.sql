WITH means AS (
  SELECT department, AVG(CASE WHEN isnan(annual_salary) THEN NULL ELSE annual_salary END) AS annual_salary
  FROM roster WHERE department IS NOT NULL GROUP BY department
)
SELECT department, annual_salary FROM means
WHERE annual_salary = (SELECT MAX(annual_salary) FROM means)
ORDER BY department
