SELECT time, latitude, longitude,
  MAX(CASE WHEN (high_vegetation_cover::VARCHAR ILIKE '%nan%') THEN NULL ELSE high_vegetation_cover END) AS high_vegetation_cover,
  MAX(CASE WHEN (low_vegetation_cover::VARCHAR ILIKE '%nan%') THEN NULL ELSE low_vegetation_cover END) AS low_vegetation_cover,
  MAX(CASE WHEN (leaf_area_index_high_vegetation::VARCHAR ILIKE '%nan%') THEN NULL ELSE leaf_area_index_high_vegetation END) AS leaf_area_index_high_vegetation,
  MAX(CASE WHEN (leaf_area_index_low_vegetation::VARCHAR ILIKE '%nan%') THEN NULL ELSE leaf_area_index_low_vegetation END) AS leaf_area_index_low_vegetation,
  MAX(CASE WHEN (slope_of_sub_gridscale_orography::VARCHAR ILIKE '%nan%') THEN NULL ELSE slope_of_sub_gridscale_orography END) AS slope_of_sub_gridscale_orography,
  MAX(CASE WHEN (type_of_high_vegetation::VARCHAR ILIKE '%nan%') THEN NULL ELSE type_of_high_vegetation END) AS type_of_high_vegetation,
  MAX(CASE WHEN (type_of_low_vegetation::VARCHAR ILIKE '%nan%') THEN NULL ELSE type_of_low_vegetation END) AS type_of_low_vegetation
FROM weather_hourly GROUP BY time, latitude, longitude
