WITH base AS (
  SELECT department, full_or_part_time FROM roster
  WHERE department IS NOT NULL AND full_or_part_time IS NOT NULL
),
depts AS (SELECT DISTINCT department FROM base),
types AS (SELECT DISTINCT full_or_part_time FROM base),
cells AS (
  SELECT d.department, t.full_or_part_time,
         (SELECT COUNT(*) FROM base b
           WHERE b.department = d.department AND b.full_or_part_time = t.full_or_part_time) AS count
  FROM depts d, types t
)
SELECT department, full_or_part_time, count FROM cells
UNION ALL
SELECT department, 'Total', COUNT(*) FROM base GROUP BY department
UNION ALL
SELECT 'Total', full_or_part_time, COUNT(*) FROM base GROUP BY full_or_part_time
UNION ALL
SELECT 'Total', 'Total', COUNT(*) FROM base HAVING COUNT(*) > 0
