WITH loads AS (
  SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date,
         lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots) d
), lines AS (
  SELECT s.snapshot_date, next_date, previous_date, name, department,
         CASE WHEN NOT isnan(annual_salary) THEN annual_salary END AS annual_salary,
         CASE WHEN NOT isnan(hourly_rate) THEN hourly_rate END AS hourly_rate,
  FROM roster_snapshots s JOIN loads USING (snapshot_date)
), numbered AS (
  -- Equal lines are told apart by number, so that EXCEPT cancels them one for one.
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, name, department, annual_salary, hourly_rate) AS copy
  FROM lines
), later AS (
  SELECT snapshot_date AS day, name, department, annual_salary, hourly_rate, copy
  FROM numbered WHERE previous_date IS NOT NULL
), earlier AS (
  SELECT next_date AS day, name, department, annual_salary, hourly_rate, copy
  FROM numbered WHERE next_date IS NOT NULL
), new AS (
  SELECT *, row_number() OVER (PARTITION BY day, name, department
                               ORDER BY annual_salary NULLS LAST, hourly_rate NULLS LAST) AS place
  FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier) t
), old AS (
  SELECT *, row_number() OVER (PARTITION BY day, name, department
                               ORDER BY annual_salary NULLS LAST, hourly_rate NULLS LAST) AS place
  FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later) t
)
SELECT coalesce(n.day, o.day) AS snapshot_date,
       CASE WHEN n.place IS NULL THEN o.name ELSE n.name END AS name,
       CASE WHEN n.place IS NULL THEN o.department ELSE n.department END AS department,
       CASE WHEN o.place IS NULL THEN 'added' WHEN n.place IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.annual_salary AS old_annual_salary, n.annual_salary AS new_annual_salary,
       o.hourly_rate AS old_hourly_rate, n.hourly_rate AS new_hourly_rate
FROM new n FULL JOIN old o
  ON n.day = o.day AND n.place = o.place
 AND n.name IS NOT DISTINCT FROM o.name AND n.department IS NOT DISTINCT FROM o.department
