WITH snapped AS (
WITH cells AS (SELECT 49 + 0.25 * i AS clat, 240 + 0.25 * j AS clon FROM range(45) r(i), range(41) c(j)), dist AS (SELECT DISTINCT ON (fire_number) * FROM fire_records ORDER BY fire_number),
p AS (SELECT *, CASE WHEN longitude < 0 THEN longitude + 360 ELSE longitude END AS lon360 FROM dist),
pairs AS (
  SELECT p.fire_number, c.clat, c.clon, (2 * 6371.0 * ATAN2(SQRT(LEAST(GREATEST(POW(SIN((RADIANS(c.clat) - RADIANS(p.latitude)) / 2), 2) + COS(RADIANS(p.latitude)) * COS(RADIANS(c.clat)) * POW(SIN((RADIANS(c.clon) - RADIANS(p.lon360)) / 2), 2), 0), 1)), SQRT(1 - LEAST(GREATEST(POW(SIN((RADIANS(c.clat) - RADIANS(p.latitude)) / 2), 2) + COS(RADIANS(p.latitude)) * COS(RADIANS(c.clat)) * POW(SIN((RADIANS(c.clon) - RADIANS(p.lon360)) / 2), 2), 0), 1)))) AS d
  FROM p, cells c WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
), best AS (
  SELECT fire_number, ARG_MIN(clat, (d, -clat, clon)) AS cell_latitude, ARG_MIN(clon, (d, -clat, clon)) AS cell_longitude,
    MIN(d) AS distance_km FROM pairs GROUP BY fire_number
)
SELECT p.fire_number, CAST(p.date AS DATE) AS day, b.cell_latitude, b.cell_longitude, b.distance_km, p.fire_type
FROM p LEFT JOIN best b USING (fire_number)
)
SELECT cell_latitude AS latitude, cell_longitude AS longitude, COUNT(DISTINCT fire_number) AS n_fires,
  MIN(day) AS first_day, MAX(day) AS last_day
FROM snapped WHERE cell_latitude IS NOT NULL GROUP BY 1, 2
