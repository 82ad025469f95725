SELECT CASE WHEN is_total = 1 THEN 'Total' ELSE dept END AS department,
       CAST(n_full AS DOUBLE) / n AS F,
       CAST(n_part AS DOUBLE) / n AS P
FROM (
  SELECT department AS dept, GROUPING(department) AS is_total, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE full_or_part_time = 'F') AS n_full,
         COUNT(*) FILTER (WHERE full_or_part_time = 'P') AS n_part
  FROM roster
  WHERE department IS NOT NULL AND full_or_part_time IS NOT NULL
  GROUP BY ROLLUP (department)
) t
WHERE n > 0
ORDER BY is_total, dept
