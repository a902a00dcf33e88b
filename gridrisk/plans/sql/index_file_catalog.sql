WITH lng AS (
  SELECT file_name, 'inputs' AS dialect, z AS day_number, latitude, longitude, value FROM index_inputs
  UNION ALL SELECT file_name, 'outputs', "Time", "Latitude", "Longitude", value FROM index_outputs
),
parsed AS (
  SELECT *, regexp_extract(file_name, '^(?:processed_)?(.+)_([0-9]{4})\.nc$', 1) AS variable,
    CAST(regexp_extract(file_name, '^(?:processed_)?(.+)_([0-9]{4})\.nc$', 2) AS INTEGER) AS year,
    CASE WHEN value::VARCHAR ILIKE '%nan%' THEN NULL ELSE value END AS v FROM lng
)
SELECT file_name, dialect, ANY_VALUE(variable) AS variable, ANY_VALUE(year) AS year, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE value IS NULL OR (value::VARCHAR ILIKE '%nan%')) AS n_nan, COUNT(DISTINCT day_number) AS n_days,
  COUNT(DISTINCT (latitude, longitude)) AS n_cells
FROM parsed GROUP BY file_name, dialect
