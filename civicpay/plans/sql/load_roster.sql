SELECT name, job_titles, department, full_or_part_time, salary_or_hourly,
       CASE WHEN isnan(typical_hours) THEN NULL ELSE typical_hours END AS typical_hours,
       CASE WHEN isnan(annual_salary) THEN NULL ELSE annual_salary END AS annual_salary,
       CASE WHEN isnan(hourly_rate) THEN NULL ELSE hourly_rate END AS hourly_rate
FROM roster
