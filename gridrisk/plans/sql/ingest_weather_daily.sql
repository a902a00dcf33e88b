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
