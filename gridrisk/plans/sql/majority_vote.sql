WITH b AS (SELECT * FROM model_scores WHERE model IN ('ann', 'rf', 'svm', 'xgb')),
k AS (SELECT latitude, longitude, date FROM b GROUP BY ALL HAVING COUNT(DISTINCT model) = 4)
SELECT k.latitude, k.longitude, k.date, MAX(b.label) AS label,
  CAST(SUM(CASE WHEN b.score > 0.5 THEN 1 ELSE 0 END) AS INTEGER) AS votes,
  CASE WHEN 2 * SUM(CASE WHEN b.score > 0.5 THEN 1 ELSE 0 END) > 4 THEN 1 ELSE 0 END AS prediction
FROM k JOIN b USING (latitude, longitude, date) GROUP BY ALL
