SELECT name, department, full_or_part_time, salary_or_hourly, 'type' AS problem
FROM roster WHERE full_or_part_time IS NULL OR full_or_part_time NOT IN ('F', 'P')
UNION ALL
SELECT name, department, full_or_part_time, salary_or_hourly, 'basis'
FROM roster WHERE salary_or_hourly IS NULL OR salary_or_hourly NOT IN ('Salary', 'Hourly')
UNION ALL
SELECT name, department, full_or_part_time, salary_or_hourly, 'salary'
FROM roster WHERE salary_or_hourly = 'Salary' AND (annual_salary IS NULL OR isnan(annual_salary))
UNION ALL
SELECT name, department, full_or_part_time, salary_or_hourly, 'rate'
FROM roster WHERE salary_or_hourly = 'Hourly' AND (hourly_rate IS NULL OR isnan(hourly_rate))
