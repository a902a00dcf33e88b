SELECT 'fire_number' AS column_name, NULL::VARCHAR AS "group", COUNT(fire_number) AS non_null, COUNT(*) - COUNT(fire_number) AS nulls FROM fire_records
UNION ALL
SELECT 'fire_number', COALESCE(general_cause, '(null)'), COUNT(fire_number), COUNT(*) - COUNT(fire_number) FROM fire_records GROUP BY 2
UNION ALL
SELECT 'date' AS column_name, NULL::VARCHAR AS "group", COUNT(date) AS non_null, COUNT(*) - COUNT(date) AS nulls FROM fire_records
UNION ALL
SELECT 'date', COALESCE(general_cause, '(null)'), COUNT(date), COUNT(*) - COUNT(date) FROM fire_records GROUP BY 2
UNION ALL
SELECT 'latitude' AS column_name, NULL::VARCHAR AS "group", COUNT(latitude) AS non_null, COUNT(*) - COUNT(latitude) AS nulls FROM fire_records
UNION ALL
SELECT 'latitude', COALESCE(general_cause, '(null)'), COUNT(latitude), COUNT(*) - COUNT(latitude) FROM fire_records GROUP BY 2
UNION ALL
SELECT 'longitude' AS column_name, NULL::VARCHAR AS "group", COUNT(longitude) AS non_null, COUNT(*) - COUNT(longitude) AS nulls FROM fire_records
UNION ALL
SELECT 'longitude', COALESCE(general_cause, '(null)'), COUNT(longitude), COUNT(*) - COUNT(longitude) FROM fire_records GROUP BY 2
UNION ALL
SELECT 'general_cause' AS column_name, NULL::VARCHAR AS "group", COUNT(general_cause) AS non_null, COUNT(*) - COUNT(general_cause) AS nulls FROM fire_records
UNION ALL
SELECT 'general_cause', COALESCE(general_cause, '(null)'), COUNT(general_cause), COUNT(*) - COUNT(general_cause) FROM fire_records GROUP BY 2
UNION ALL
SELECT 'fire_type' AS column_name, NULL::VARCHAR AS "group", COUNT(fire_type) AS non_null, COUNT(*) - COUNT(fire_type) AS nulls FROM fire_records
UNION ALL
SELECT 'fire_type', COALESCE(general_cause, '(null)'), COUNT(fire_type), COUNT(*) - COUNT(fire_type) FROM fire_records GROUP BY 2
UNION ALL
SELECT 'fuel_type' AS column_name, NULL::VARCHAR AS "group", COUNT(fuel_type) AS non_null, COUNT(*) - COUNT(fuel_type) AS nulls FROM fire_records
UNION ALL
SELECT 'fuel_type', COALESCE(general_cause, '(null)'), COUNT(fuel_type), COUNT(*) - COUNT(fuel_type) FROM fire_records GROUP BY 2
UNION ALL
SELECT 'year' AS column_name, NULL::VARCHAR AS "group", COUNT(year) AS non_null, COUNT(*) - COUNT(year) AS nulls FROM fire_records
UNION ALL
SELECT 'year', COALESCE(general_cause, '(null)'), COUNT(year), COUNT(*) - COUNT(year) FROM fire_records GROUP BY 2
