SELECT name, job_titles, department, full_or_part_time, salary_or_hourly,
       typical_hours, annual_salary, hourly_rate, COUNT(*) AS copies
FROM roster
GROUP BY ALL
HAVING COUNT(*) >= 2
