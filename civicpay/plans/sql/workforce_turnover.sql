WITH loads AS (
  SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date,
         lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
  FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots) d
), people AS (
  SELECT DISTINCT snapshot_date, previous_date, next_date, lower(trim(name)) AS person, department
  FROM roster_snapshots JOIN loads USING (snapshot_date) WHERE name IS NOT NULL
), later AS (
  SELECT snapshot_date AS day, person, department FROM people WHERE previous_date IS NOT NULL
), earlier AS (
  SELECT next_date AS day, person, department FROM people WHERE next_date IS NOT NULL
), flags AS (
  SELECT day, department, person, true AS here, false AS was_here FROM later
  UNION ALL SELECT day, department, person, false, true FROM earlier
), listed AS (
  SELECT day, department, person, bool_or(here) AS here, bool_or(was_here) AS was_here FROM flags GROUP BY ALL
), known AS (
  SELECT l.*, (day, person) IN (SELECT (day, person) FROM later) AS employed,
         (day, person) IN (SELECT (day, person) FROM earlier) AS was_employed
  FROM listed l
)
SELECT day AS snapshot_date, department, count(*) FILTER (WHERE was_here) AS previous,
       count(*) FILTER (WHERE NOT was_here AND NOT was_employed) AS joined,
       count(*) FILTER (WHERE NOT was_here AND was_employed) AS moved_in,
       count(*) FILTER (WHERE NOT here AND NOT employed) AS departed,
       count(*) FILTER (WHERE NOT here AND employed) AS moved_out,
       count(*) FILTER (WHERE here) AS employees
FROM known GROUP BY 1, 2
