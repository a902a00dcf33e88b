WITH dist AS (SELECT DISTINCT ON (fire_number) * FROM fire_records ORDER BY fire_number),
k AS (SELECT CASE WHEN regexp_replace(fuel_type, '^\s+|\s+$', '', 'g') = '' THEN 'Other' ELSE regexp_replace(fuel_type, '^\s+|\s+$', '', 'g') END AS fuel_type, regexp_replace(fire_type, '^\s+|\s+$', '', 'g') AS fire_type FROM dist
      WHERE fuel_type IS NOT NULL AND fire_type IS NOT NULL)
SELECT f.fuel_type, t.fire_type,
  (SELECT COUNT(*) FROM k WHERE k.fuel_type = f.fuel_type AND k.fire_type = t.fire_type) AS n
FROM (SELECT DISTINCT fuel_type FROM k) f CROSS JOIN (SELECT DISTINCT fire_type FROM k) t
