SELECT department, CAST(FLOOR(annual_salary / 10000) * 10000 AS BIGINT) AS band_start, COUNT(*) AS lines
FROM roster
WHERE department IS NOT NULL AND annual_salary IS NOT NULL AND NOT isnan(annual_salary)
GROUP BY 1, 2
ORDER BY department, band_start
