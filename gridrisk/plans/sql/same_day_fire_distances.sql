WITH dist AS (SELECT DISTINCT ON (fire_number) * FROM fire_records ORDER BY fire_number),
p AS (SELECT fire_number, CAST(date AS DATE) AS day, latitude, longitude FROM dist
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.day, a.fire_number AS fire_a, b.fire_number AS fire_b,
    (2 * 6371.0088 * ATAN2(SQRT(LEAST(GREATEST(POW(SIN((RADIANS(b.latitude) - RADIANS(a.latitude)) / 2), 2) + COS(RADIANS(a.latitude)) * COS(RADIANS(b.latitude)) * POW(SIN((RADIANS(b.longitude) - RADIANS(a.longitude)) / 2), 2), 0), 1)), SQRT(1 - LEAST(GREATEST(POW(SIN((RADIANS(b.latitude) - RADIANS(a.latitude)) / 2), 2) + COS(RADIANS(a.latitude)) * COS(RADIANS(b.latitude)) * POW(SIN((RADIANS(b.longitude) - RADIANS(a.longitude)) / 2), 2), 0), 1)))) AS distance_km
  FROM p a CROSS JOIN p b WHERE a.day = b.day AND a.fire_number <> b.fire_number
)
SELECT * FROM pairs WHERE distance_km > 0
