WITH pred AS (
  SELECT *, CAST(score > (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS INTEGER) AS prediction, (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS threshold
  FROM model_scores
)
SELECT model, latitude, longitude,
  CAST(SUM(CASE WHEN prediction = 1 AND label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
  CAST(SUM(CASE WHEN prediction = 0 AND label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
  CAST(SUM(CASE WHEN prediction <> label THEN 1 ELSE 0 END) AS BIGINT) AS errors
FROM pred GROUP BY model, latitude, longitude
