WITH pred AS (
  SELECT *, CAST(score > (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS INTEGER) AS prediction, (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS threshold
  FROM model_scores
),
models AS (SELECT model, COUNT(*) AS rows FROM pred GROUP BY model),
pairs AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, prediction))
SELECT m.model, p.label, p.prediction,
  CAST((SELECT COUNT(*) FROM pred x WHERE x.model = m.model AND x.label = p.label AND x.prediction = p.prediction) AS BIGINT) AS n,
  100.0 * (SELECT COUNT(*) FROM pred x WHERE x.model = m.model AND x.label = p.label AND x.prediction = p.prediction) / m.rows AS percent
FROM models m CROSS JOIN pairs p
