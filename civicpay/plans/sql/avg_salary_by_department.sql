SELECT department, AVG(CASE WHEN isnan(annual_salary) THEN NULL ELSE annual_salary END) AS annual_salary
FROM roster
WHERE department IS NOT NULL
GROUP BY department
ORDER BY annual_salary ASC NULLS LAST, department
