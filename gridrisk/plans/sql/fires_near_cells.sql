WITH cells AS (SELECT 49 + 0.25 * i AS clat, 240 + 0.25 * j AS clon FROM range(45) r(i), range(41) c(j)), dist AS (SELECT DISTINCT ON (fire_number) * FROM fire_records ORDER BY fire_number),
p AS (SELECT *, CASE WHEN longitude < 0 THEN longitude + 360 ELSE longitude END AS lon360 FROM dist
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (SELECT p.fire_number, c.clat, c.clon, (2 * 6371.0 * ATAN2(SQRT(LEAST(GREATEST(POW(SIN((RADIANS(c.clat) - RADIANS(p.latitude)) / 2), 2) + COS(RADIANS(p.latitude)) * COS(RADIANS(c.clat)) * POW(SIN((RADIANS(c.clon) - RADIANS(p.lon360)) / 2), 2), 0), 1)), SQRT(1 - LEAST(GREATEST(POW(SIN((RADIANS(c.clat) - RADIANS(p.latitude)) / 2), 2) + COS(RADIANS(p.latitude)) * COS(RADIANS(c.clat)) * POW(SIN((RADIANS(c.clon) - RADIANS(p.lon360)) / 2), 2), 0), 1)))) AS d FROM p, cells c)
SELECT fire_number, clat AS latitude, clon AS longitude, d AS distance_km FROM pairs WHERE d <= 30.0
