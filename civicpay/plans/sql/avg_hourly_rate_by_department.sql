SELECT department, AVG(CASE WHEN isnan(hourly_rate) THEN NULL ELSE hourly_rate END) AS hourly_rate
FROM roster
WHERE department IS NOT NULL
GROUP BY department
ORDER BY hourly_rate ASC NULLS LAST, department
