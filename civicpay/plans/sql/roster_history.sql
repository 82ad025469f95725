-- Every line with the loads that hold it; a run ends where the next load lacks it or has other copies.
WITH loads AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n
  FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots) d
), held AS (
  SELECT name, job_titles, department, full_or_part_time, salary_or_hourly,
         CASE WHEN NOT isnan(typical_hours) THEN typical_hours END AS typical_hours,
         CASE WHEN NOT isnan(annual_salary) THEN annual_salary END AS annual_salary,
         CASE WHEN NOT isnan(hourly_rate) THEN hourly_rate END AS hourly_rate,
         n, count(*) AS copies
  FROM roster_snapshots JOIN loads USING (snapshot_date)
  GROUP BY ALL
), started AS (
  SELECT *, coalesce(lag(n) OVER line = n - 1 AND lag(copies) OVER line = copies, false) AS goes_on
  FROM held
  WINDOW line AS (PARTITION BY name, job_titles, department, full_or_part_time, salary_or_hourly,
                  typical_hours, annual_salary, hourly_rate ORDER BY n)
), runs AS (
  SELECT *, count(*) FILTER (WHERE NOT goes_on) OVER (
           PARTITION BY name, job_titles, department, full_or_part_time, salary_or_hourly,
                        typical_hours, annual_salary, hourly_rate ORDER BY n) AS run
  FROM started
), spans AS (
  SELECT name, job_titles, department, full_or_part_time, salary_or_hourly, typical_hours,
         annual_salary, hourly_rate, copies, run, min(n) AS first, max(n) AS last
  FROM runs GROUP BY ALL
)
SELECT name, job_titles, department, full_or_part_time, salary_or_hourly, typical_hours,
       annual_salary, hourly_rate, copies, f.snapshot_date AS valid_from, t.snapshot_date AS valid_to
FROM spans JOIN loads f ON f.n = first LEFT JOIN loads t ON t.n = last + 1
