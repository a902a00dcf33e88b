WITH dist AS (SELECT DISTINCT ON (fire_number) * FROM fire_records ORDER BY fire_number),
k AS (SELECT year, regexp_replace(fire_type, '^\s+|\s+$', '', 'g') AS fire_type FROM dist WHERE year IS NOT NULL AND fire_type IS NOT NULL)
SELECT y.year, t.fire_type,
  (SELECT COUNT(*) FROM k WHERE k.year = y.year AND k.fire_type = t.fire_type) AS n
FROM (SELECT DISTINCT year FROM k) y CROSS JOIN (SELECT DISTINCT fire_type FROM k) t
