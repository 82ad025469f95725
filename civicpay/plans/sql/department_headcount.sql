SELECT department, COUNT(*) AS lines, COUNT(DISTINCT name) AS names,
       COUNT(*) FILTER (WHERE full_or_part_time = 'F') AS full_time,
       COUNT(*) FILTER (WHERE full_or_part_time = 'P') AS part_time
FROM roster
WHERE department IS NOT NULL
GROUP BY department
ORDER BY department
