SELECT name, department, COUNT(*) AS lines, COUNT(DISTINCT job_titles) AS distinct_titles
FROM roster
GROUP BY name, department
HAVING COUNT(*) >= 2
