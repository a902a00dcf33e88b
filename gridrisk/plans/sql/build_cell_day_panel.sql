WITH grid AS (
WITH w AS (
WITH box AS (SELECT * FROM weather_hourly WHERE latitude BETWEEN 49 AND 60 AND longitude BETWEEN 240 AND 250),
days AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM box),
cells AS (SELECT DISTINCT latitude, longitude FROM box),
agg AS (SELECT CAST(time AS DATE) AS date, latitude, longitude,
  MAX(CASE WHEN (high_vegetation_cover::VARCHAR ILIKE '%nan%') THEN NULL ELSE high_vegetation_cover END) AS high_vegetation_cover,
  MAX(CASE WHEN (low_vegetation_cover::VARCHAR ILIKE '%nan%') THEN NULL ELSE low_vegetation_cover END) AS low_vegetation_cover,
  MAX(CASE WHEN (leaf_area_index_high_vegetation::VARCHAR ILIKE '%nan%') THEN NULL ELSE leaf_area_index_high_vegetation END) AS leaf_area_index_high_vegetation,
  MAX(CASE WHEN (leaf_area_index_low_vegetation::VARCHAR ILIKE '%nan%') THEN NULL ELSE leaf_area_index_low_vegetation END) AS leaf_area_index_low_vegetation,
  MAX(CASE WHEN (slope_of_sub_gridscale_orography::VARCHAR ILIKE '%nan%') THEN NULL ELSE slope_of_sub_gridscale_orography END) AS slope_of_sub_gridscale_orography,
  MAX(CASE WHEN (type_of_high_vegetation::VARCHAR ILIKE '%nan%') THEN NULL ELSE type_of_high_vegetation END) AS type_of_high_vegetation,
  MAX(CASE WHEN (type_of_low_vegetation::VARCHAR ILIKE '%nan%') THEN NULL ELSE type_of_low_vegetation END) AS type_of_low_vegetation
  FROM box GROUP BY ALL)
SELECT d.date, c.latitude, c.longitude, a.high_vegetation_cover, a.low_vegetation_cover, a.leaf_area_index_high_vegetation, a.leaf_area_index_low_vegetation, a.slope_of_sub_gridscale_orography, a.type_of_high_vegetation, a.type_of_low_vegetation
FROM days d CROSS JOIN cells c LEFT JOIN agg a ON a.date = d.date AND a.latitude = c.latitude AND a.longitude = c.longitude
), i AS (
WITH lng AS (
  SELECT file_name, 'inputs' AS dialect, z AS day_number, latitude, longitude, value FROM index_inputs
  UNION ALL SELECT file_name, 'outputs', "Time", "Latitude", "Longitude", value FROM index_outputs
),
parsed AS (
  SELECT *, regexp_extract(file_name, '^(?:processed_)?(.+)_([0-9]{4})\.nc$', 1) AS variable,
    CAST(regexp_extract(file_name, '^(?:processed_)?(.+)_([0-9]{4})\.nc$', 2) AS INTEGER) AS year,
    CASE WHEN value::VARCHAR ILIKE '%nan%' THEN NULL ELSE value END AS v FROM lng
),
d AS (SELECT make_date(year, 1, 1) + (day_number - 1) * INTERVAL 1 DAY AS ts, * FROM parsed
  WHERE latitude BETWEEN 49 AND 60 AND longitude BETWEEN 240 AND 250)
SELECT CAST(ts AS DATE) AS date, latitude, longitude,
  MAX(CASE WHEN variable = '24hr_accumulated_precipitation' AND NOT (value::VARCHAR ILIKE '%nan%') THEN value END) AS "24hr_accumulated_precipitation",
  MAX(CASE WHEN variable = '24hr_max_temperature' AND NOT (value::VARCHAR ILIKE '%nan%') THEN value END) AS "24hr_max_temperature",
  MAX(CASE WHEN variable = 'global_noon_LST_2m_temperature' AND NOT (value::VARCHAR ILIKE '%nan%') THEN value END) AS "global_noon_LST_2m_temperature",
  MAX(CASE WHEN variable = 'global_noon_LST_relative_humidity' AND NOT (value::VARCHAR ILIKE '%nan%') THEN value END) AS "global_noon_LST_relative_humidity",
  MAX(CASE WHEN variable = 'global_noon_LST_wind_speed' AND NOT (value::VARCHAR ILIKE '%nan%') THEN value END) AS "global_noon_LST_wind_speed",
  MAX(CASE WHEN variable = 'BUI' AND NOT (value::VARCHAR ILIKE '%nan%') THEN value END) AS "BUI",
  MAX(CASE WHEN variable = 'DC' AND NOT (value::VARCHAR ILIKE '%nan%') THEN value END) AS "DC",
  MAX(CASE WHEN variable = 'DMC' AND NOT (value::VARCHAR ILIKE '%nan%') THEN value END) AS "DMC",
  MAX(CASE WHEN variable = 'FFMC' AND NOT (value::VARCHAR ILIKE '%nan%') THEN value END) AS "FFMC",
  MAX(CASE WHEN variable = 'FWI' AND NOT (value::VARCHAR ILIKE '%nan%') THEN value END) AS "FWI"
FROM d GROUP BY 1, 2, 3
)
SELECT COALESCE(w.date, i.date) AS date, COALESCE(w.latitude, i.latitude) AS latitude, COALESCE(w.longitude, i.longitude) AS longitude,
  w.high_vegetation_cover, w.low_vegetation_cover, w.leaf_area_index_high_vegetation, w.leaf_area_index_low_vegetation, w.slope_of_sub_gridscale_orography, w.type_of_high_vegetation, w.type_of_low_vegetation,
  i."24hr_accumulated_precipitation", i."24hr_max_temperature", i."global_noon_LST_2m_temperature", i."global_noon_LST_relative_humidity", i."global_noon_LST_wind_speed", i."BUI", i."DC", i."DMC", i."FFMC", i."FWI"
FROM w FULL OUTER JOIN i ON w.date = i.date AND w.latitude = i.latitude AND w.longitude = i.longitude
), snapped AS (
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
), active AS (
  SELECT DISTINCT cell_latitude AS latitude, cell_longitude AS longitude FROM snapped WHERE cell_latitude IS NOT NULL
), ev AS (
  SELECT day AS date, cell_latitude AS latitude, cell_longitude AS longitude, COUNT(DISTINCT fire_number) AS event_count,
    MAX(CASE WHEN fire_type IS NOT NULL THEN 1 ELSE 0 END) AS fire
  FROM snapped WHERE cell_latitude IS NOT NULL GROUP BY 1, 2, 3
), g AS (
  SELECT * FROM grid WHERE (latitude, longitude) IN (SELECT (latitude, longitude) FROM active)
)
SELECT COALESCE(g.date, ev.date) AS date, COALESCE(g.latitude, ev.latitude) AS latitude,
  COALESCE(g.longitude, ev.longitude) AS longitude, CAST(COALESCE(ev.fire, 0) AS INTEGER) AS fire,
  CAST(COALESCE(ev.event_count, 0) AS BIGINT) AS event_count,
  g."high_vegetation_cover", g."low_vegetation_cover", g."leaf_area_index_high_vegetation", g."leaf_area_index_low_vegetation", g."slope_of_sub_gridscale_orography", g."type_of_high_vegetation", g."type_of_low_vegetation", g."24hr_accumulated_precipitation", g."24hr_max_temperature", g."global_noon_LST_2m_temperature", g."global_noon_LST_relative_humidity", g."global_noon_LST_wind_speed", g."BUI", g."DC", g."DMC", g."FFMC", g."FWI"
FROM g FULL OUTER JOIN ev ON g.date = ev.date AND g.latitude = ev.latitude AND g.longitude = ev.longitude
