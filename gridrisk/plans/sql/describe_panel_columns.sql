WITH h AS (
WITH panel AS (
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
), h AS (
  SELECT date, latitude, longitude, fire, "high_vegetation_cover", "low_vegetation_cover", "leaf_area_index_high_vegetation", "leaf_area_index_low_vegetation", "slope_of_sub_gridscale_orography", "type_of_high_vegetation", "type_of_low_vegetation", "24hr_accumulated_precipitation", "24hr_max_temperature", "global_noon_LST_2m_temperature", "global_noon_LST_relative_humidity", "global_noon_LST_wind_speed", "BUI", "DC", "DMC", "FFMC", "FWI",
    CAST(CASE WHEN ROW_NUMBER() OVER w > 3 THEN SUM(fire) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) ELSE 0 END AS BIGINT) AS fire_count_past_3Days, CAST(CASE WHEN ROW_NUMBER() OVER w > 7 THEN SUM(fire) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) ELSE 0 END AS BIGINT) AS fire_count_past_7Days, CAST(CASE WHEN ROW_NUMBER() OVER w > 10 THEN SUM(fire) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) ELSE 0 END AS BIGINT) AS fire_count_past_10Days, CAST(CASE WHEN ROW_NUMBER() OVER w > 30 THEN SUM(fire) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) ELSE 0 END AS BIGINT) AS fire_count_past_30Days, LAG("24hr_max_temperature", 1) OVER w AS "24hr_max_temperature_1dayLag", LAG("24hr_max_temperature", 2) OVER w AS "24hr_max_temperature_2dayLag", LAG("global_noon_LST_2m_temperature", 1) OVER w AS "global_noon_LST_2m_temperature_1dayLag", LAG("global_noon_LST_2m_temperature", 2) OVER w AS "global_noon_LST_2m_temperature_2dayLag"
  FROM panel WINDOW w AS (PARTITION BY latitude, longitude ORDER BY date)
)
SELECT * FROM h WHERE "date" IS NOT NULL AND "latitude" IS NOT NULL AND "longitude" IS NOT NULL AND "fire" IS NOT NULL AND "high_vegetation_cover" IS NOT NULL AND "low_vegetation_cover" IS NOT NULL AND "leaf_area_index_high_vegetation" IS NOT NULL AND "leaf_area_index_low_vegetation" IS NOT NULL AND "slope_of_sub_gridscale_orography" IS NOT NULL AND "type_of_high_vegetation" IS NOT NULL AND "type_of_low_vegetation" IS NOT NULL AND "24hr_accumulated_precipitation" IS NOT NULL AND "24hr_max_temperature" IS NOT NULL AND "global_noon_LST_2m_temperature" IS NOT NULL AND "global_noon_LST_relative_humidity" IS NOT NULL AND "global_noon_LST_wind_speed" IS NOT NULL AND "BUI" IS NOT NULL AND "DC" IS NOT NULL AND "DMC" IS NOT NULL AND "FFMC" IS NOT NULL AND "FWI" IS NOT NULL AND "fire_count_past_3Days" IS NOT NULL AND "fire_count_past_7Days" IS NOT NULL AND "fire_count_past_10Days" IS NOT NULL AND "fire_count_past_30Days" IS NOT NULL AND "24hr_max_temperature_1dayLag" IS NOT NULL AND "24hr_max_temperature_2dayLag" IS NOT NULL AND "global_noon_LST_2m_temperature_1dayLag" IS NOT NULL AND "global_noon_LST_2m_temperature_2dayLag" IS NOT NULL
)
SELECT 'fire' AS column_name, COUNT("fire") AS count, AVG("fire") AS mean, STDDEV_SAMP("fire") AS std, MIN("fire")::DOUBLE AS min,
  QUANTILE_CONT("fire"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("fire"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("fire"::DOUBLE, 0.75) AS q75, MAX("fire")::DOUBLE AS max FROM h
UNION ALL
SELECT 'high_vegetation_cover' AS column_name, COUNT("high_vegetation_cover") AS count, AVG("high_vegetation_cover") AS mean, STDDEV_SAMP("high_vegetation_cover") AS std, MIN("high_vegetation_cover")::DOUBLE AS min,
  QUANTILE_CONT("high_vegetation_cover"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("high_vegetation_cover"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("high_vegetation_cover"::DOUBLE, 0.75) AS q75, MAX("high_vegetation_cover")::DOUBLE AS max FROM h
UNION ALL
SELECT 'low_vegetation_cover' AS column_name, COUNT("low_vegetation_cover") AS count, AVG("low_vegetation_cover") AS mean, STDDEV_SAMP("low_vegetation_cover") AS std, MIN("low_vegetation_cover")::DOUBLE AS min,
  QUANTILE_CONT("low_vegetation_cover"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("low_vegetation_cover"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("low_vegetation_cover"::DOUBLE, 0.75) AS q75, MAX("low_vegetation_cover")::DOUBLE AS max FROM h
UNION ALL
SELECT 'leaf_area_index_high_vegetation' AS column_name, COUNT("leaf_area_index_high_vegetation") AS count, AVG("leaf_area_index_high_vegetation") AS mean, STDDEV_SAMP("leaf_area_index_high_vegetation") AS std, MIN("leaf_area_index_high_vegetation")::DOUBLE AS min,
  QUANTILE_CONT("leaf_area_index_high_vegetation"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("leaf_area_index_high_vegetation"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("leaf_area_index_high_vegetation"::DOUBLE, 0.75) AS q75, MAX("leaf_area_index_high_vegetation")::DOUBLE AS max FROM h
UNION ALL
SELECT 'leaf_area_index_low_vegetation' AS column_name, COUNT("leaf_area_index_low_vegetation") AS count, AVG("leaf_area_index_low_vegetation") AS mean, STDDEV_SAMP("leaf_area_index_low_vegetation") AS std, MIN("leaf_area_index_low_vegetation")::DOUBLE AS min,
  QUANTILE_CONT("leaf_area_index_low_vegetation"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("leaf_area_index_low_vegetation"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("leaf_area_index_low_vegetation"::DOUBLE, 0.75) AS q75, MAX("leaf_area_index_low_vegetation")::DOUBLE AS max FROM h
UNION ALL
SELECT 'slope_of_sub_gridscale_orography' AS column_name, COUNT("slope_of_sub_gridscale_orography") AS count, AVG("slope_of_sub_gridscale_orography") AS mean, STDDEV_SAMP("slope_of_sub_gridscale_orography") AS std, MIN("slope_of_sub_gridscale_orography")::DOUBLE AS min,
  QUANTILE_CONT("slope_of_sub_gridscale_orography"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("slope_of_sub_gridscale_orography"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("slope_of_sub_gridscale_orography"::DOUBLE, 0.75) AS q75, MAX("slope_of_sub_gridscale_orography")::DOUBLE AS max FROM h
UNION ALL
SELECT 'type_of_high_vegetation' AS column_name, COUNT("type_of_high_vegetation") AS count, AVG("type_of_high_vegetation") AS mean, STDDEV_SAMP("type_of_high_vegetation") AS std, MIN("type_of_high_vegetation")::DOUBLE AS min,
  QUANTILE_CONT("type_of_high_vegetation"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("type_of_high_vegetation"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("type_of_high_vegetation"::DOUBLE, 0.75) AS q75, MAX("type_of_high_vegetation")::DOUBLE AS max FROM h
UNION ALL
SELECT 'type_of_low_vegetation' AS column_name, COUNT("type_of_low_vegetation") AS count, AVG("type_of_low_vegetation") AS mean, STDDEV_SAMP("type_of_low_vegetation") AS std, MIN("type_of_low_vegetation")::DOUBLE AS min,
  QUANTILE_CONT("type_of_low_vegetation"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("type_of_low_vegetation"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("type_of_low_vegetation"::DOUBLE, 0.75) AS q75, MAX("type_of_low_vegetation")::DOUBLE AS max FROM h
UNION ALL
SELECT '24hr_accumulated_precipitation' AS column_name, COUNT("24hr_accumulated_precipitation") AS count, AVG("24hr_accumulated_precipitation") AS mean, STDDEV_SAMP("24hr_accumulated_precipitation") AS std, MIN("24hr_accumulated_precipitation")::DOUBLE AS min,
  QUANTILE_CONT("24hr_accumulated_precipitation"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("24hr_accumulated_precipitation"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("24hr_accumulated_precipitation"::DOUBLE, 0.75) AS q75, MAX("24hr_accumulated_precipitation")::DOUBLE AS max FROM h
UNION ALL
SELECT '24hr_max_temperature' AS column_name, COUNT("24hr_max_temperature") AS count, AVG("24hr_max_temperature") AS mean, STDDEV_SAMP("24hr_max_temperature") AS std, MIN("24hr_max_temperature")::DOUBLE AS min,
  QUANTILE_CONT("24hr_max_temperature"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("24hr_max_temperature"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("24hr_max_temperature"::DOUBLE, 0.75) AS q75, MAX("24hr_max_temperature")::DOUBLE AS max FROM h
UNION ALL
SELECT 'global_noon_LST_2m_temperature' AS column_name, COUNT("global_noon_LST_2m_temperature") AS count, AVG("global_noon_LST_2m_temperature") AS mean, STDDEV_SAMP("global_noon_LST_2m_temperature") AS std, MIN("global_noon_LST_2m_temperature")::DOUBLE AS min,
  QUANTILE_CONT("global_noon_LST_2m_temperature"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("global_noon_LST_2m_temperature"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("global_noon_LST_2m_temperature"::DOUBLE, 0.75) AS q75, MAX("global_noon_LST_2m_temperature")::DOUBLE AS max FROM h
UNION ALL
SELECT 'global_noon_LST_relative_humidity' AS column_name, COUNT("global_noon_LST_relative_humidity") AS count, AVG("global_noon_LST_relative_humidity") AS mean, STDDEV_SAMP("global_noon_LST_relative_humidity") AS std, MIN("global_noon_LST_relative_humidity")::DOUBLE AS min,
  QUANTILE_CONT("global_noon_LST_relative_humidity"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("global_noon_LST_relative_humidity"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("global_noon_LST_relative_humidity"::DOUBLE, 0.75) AS q75, MAX("global_noon_LST_relative_humidity")::DOUBLE AS max FROM h
UNION ALL
SELECT 'global_noon_LST_wind_speed' AS column_name, COUNT("global_noon_LST_wind_speed") AS count, AVG("global_noon_LST_wind_speed") AS mean, STDDEV_SAMP("global_noon_LST_wind_speed") AS std, MIN("global_noon_LST_wind_speed")::DOUBLE AS min,
  QUANTILE_CONT("global_noon_LST_wind_speed"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("global_noon_LST_wind_speed"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("global_noon_LST_wind_speed"::DOUBLE, 0.75) AS q75, MAX("global_noon_LST_wind_speed")::DOUBLE AS max FROM h
UNION ALL
SELECT 'BUI' AS column_name, COUNT("BUI") AS count, AVG("BUI") AS mean, STDDEV_SAMP("BUI") AS std, MIN("BUI")::DOUBLE AS min,
  QUANTILE_CONT("BUI"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("BUI"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("BUI"::DOUBLE, 0.75) AS q75, MAX("BUI")::DOUBLE AS max FROM h
UNION ALL
SELECT 'DC' AS column_name, COUNT("DC") AS count, AVG("DC") AS mean, STDDEV_SAMP("DC") AS std, MIN("DC")::DOUBLE AS min,
  QUANTILE_CONT("DC"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("DC"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("DC"::DOUBLE, 0.75) AS q75, MAX("DC")::DOUBLE AS max FROM h
UNION ALL
SELECT 'DMC' AS column_name, COUNT("DMC") AS count, AVG("DMC") AS mean, STDDEV_SAMP("DMC") AS std, MIN("DMC")::DOUBLE AS min,
  QUANTILE_CONT("DMC"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("DMC"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("DMC"::DOUBLE, 0.75) AS q75, MAX("DMC")::DOUBLE AS max FROM h
UNION ALL
SELECT 'FFMC' AS column_name, COUNT("FFMC") AS count, AVG("FFMC") AS mean, STDDEV_SAMP("FFMC") AS std, MIN("FFMC")::DOUBLE AS min,
  QUANTILE_CONT("FFMC"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("FFMC"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("FFMC"::DOUBLE, 0.75) AS q75, MAX("FFMC")::DOUBLE AS max FROM h
UNION ALL
SELECT 'FWI' AS column_name, COUNT("FWI") AS count, AVG("FWI") AS mean, STDDEV_SAMP("FWI") AS std, MIN("FWI")::DOUBLE AS min,
  QUANTILE_CONT("FWI"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("FWI"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("FWI"::DOUBLE, 0.75) AS q75, MAX("FWI")::DOUBLE AS max FROM h
UNION ALL
SELECT 'fire_count_past_3Days' AS column_name, COUNT("fire_count_past_3Days") AS count, AVG("fire_count_past_3Days") AS mean, STDDEV_SAMP("fire_count_past_3Days") AS std, MIN("fire_count_past_3Days")::DOUBLE AS min,
  QUANTILE_CONT("fire_count_past_3Days"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("fire_count_past_3Days"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("fire_count_past_3Days"::DOUBLE, 0.75) AS q75, MAX("fire_count_past_3Days")::DOUBLE AS max FROM h
UNION ALL
SELECT 'fire_count_past_7Days' AS column_name, COUNT("fire_count_past_7Days") AS count, AVG("fire_count_past_7Days") AS mean, STDDEV_SAMP("fire_count_past_7Days") AS std, MIN("fire_count_past_7Days")::DOUBLE AS min,
  QUANTILE_CONT("fire_count_past_7Days"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("fire_count_past_7Days"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("fire_count_past_7Days"::DOUBLE, 0.75) AS q75, MAX("fire_count_past_7Days")::DOUBLE AS max FROM h
UNION ALL
SELECT 'fire_count_past_10Days' AS column_name, COUNT("fire_count_past_10Days") AS count, AVG("fire_count_past_10Days") AS mean, STDDEV_SAMP("fire_count_past_10Days") AS std, MIN("fire_count_past_10Days")::DOUBLE AS min,
  QUANTILE_CONT("fire_count_past_10Days"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("fire_count_past_10Days"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("fire_count_past_10Days"::DOUBLE, 0.75) AS q75, MAX("fire_count_past_10Days")::DOUBLE AS max FROM h
UNION ALL
SELECT 'fire_count_past_30Days' AS column_name, COUNT("fire_count_past_30Days") AS count, AVG("fire_count_past_30Days") AS mean, STDDEV_SAMP("fire_count_past_30Days") AS std, MIN("fire_count_past_30Days")::DOUBLE AS min,
  QUANTILE_CONT("fire_count_past_30Days"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("fire_count_past_30Days"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("fire_count_past_30Days"::DOUBLE, 0.75) AS q75, MAX("fire_count_past_30Days")::DOUBLE AS max FROM h
UNION ALL
SELECT '24hr_max_temperature_1dayLag' AS column_name, COUNT("24hr_max_temperature_1dayLag") AS count, AVG("24hr_max_temperature_1dayLag") AS mean, STDDEV_SAMP("24hr_max_temperature_1dayLag") AS std, MIN("24hr_max_temperature_1dayLag")::DOUBLE AS min,
  QUANTILE_CONT("24hr_max_temperature_1dayLag"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("24hr_max_temperature_1dayLag"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("24hr_max_temperature_1dayLag"::DOUBLE, 0.75) AS q75, MAX("24hr_max_temperature_1dayLag")::DOUBLE AS max FROM h
UNION ALL
SELECT '24hr_max_temperature_2dayLag' AS column_name, COUNT("24hr_max_temperature_2dayLag") AS count, AVG("24hr_max_temperature_2dayLag") AS mean, STDDEV_SAMP("24hr_max_temperature_2dayLag") AS std, MIN("24hr_max_temperature_2dayLag")::DOUBLE AS min,
  QUANTILE_CONT("24hr_max_temperature_2dayLag"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("24hr_max_temperature_2dayLag"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("24hr_max_temperature_2dayLag"::DOUBLE, 0.75) AS q75, MAX("24hr_max_temperature_2dayLag")::DOUBLE AS max FROM h
UNION ALL
SELECT 'global_noon_LST_2m_temperature_1dayLag' AS column_name, COUNT("global_noon_LST_2m_temperature_1dayLag") AS count, AVG("global_noon_LST_2m_temperature_1dayLag") AS mean, STDDEV_SAMP("global_noon_LST_2m_temperature_1dayLag") AS std, MIN("global_noon_LST_2m_temperature_1dayLag")::DOUBLE AS min,
  QUANTILE_CONT("global_noon_LST_2m_temperature_1dayLag"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("global_noon_LST_2m_temperature_1dayLag"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("global_noon_LST_2m_temperature_1dayLag"::DOUBLE, 0.75) AS q75, MAX("global_noon_LST_2m_temperature_1dayLag")::DOUBLE AS max FROM h
UNION ALL
SELECT 'global_noon_LST_2m_temperature_2dayLag' AS column_name, COUNT("global_noon_LST_2m_temperature_2dayLag") AS count, AVG("global_noon_LST_2m_temperature_2dayLag") AS mean, STDDEV_SAMP("global_noon_LST_2m_temperature_2dayLag") AS std, MIN("global_noon_LST_2m_temperature_2dayLag")::DOUBLE AS min,
  QUANTILE_CONT("global_noon_LST_2m_temperature_2dayLag"::DOUBLE, 0.25) AS q25, QUANTILE_CONT("global_noon_LST_2m_temperature_2dayLag"::DOUBLE, 0.5) AS q50, QUANTILE_CONT("global_noon_LST_2m_temperature_2dayLag"::DOUBLE, 0.75) AS q75, MAX("global_noon_LST_2m_temperature_2dayLag")::DOUBLE AS max FROM h
