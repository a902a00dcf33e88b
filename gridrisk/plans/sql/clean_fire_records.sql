WITH d AS (SELECT DISTINCT * FROM fire_records),
c AS (
  SELECT fire_number, date, CAST(date AS DATE) AS day, latitude, longitude, general_cause,
    regexp_replace(fire_type, '^\s+|\s+$', '', 'g') AS fire_type, CASE WHEN regexp_replace(fuel_type, '^\s+|\s+$', '', 'g') = '' THEN 'Other' ELSE regexp_replace(fuel_type, '^\s+|\s+$', '', 'g') END AS fuel_type, year,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates'
         WHEN NOT (latitude BETWEEN 48.875 AND 60.125 AND ((longitude % 360) + 360) % 360 BETWEEN 239.875 AND 250.125) THEN 'outside_box'
         WHEN NOT (YEAR(date) BETWEEN 2012 AND 2019 AND MONTH(date) BETWEEN 4 AND 10) THEN 'outside_season'
    END AS reason
  FROM d
)
SELECT fire_number, date, day, latitude, longitude, general_cause, fire_type, fuel_type, year,
  reason IS NULL AS valid, reason FROM c
