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
