WITH pred AS (
  SELECT *, CAST(score > (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS INTEGER) AS prediction, (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS threshold
  FROM model_scores
),
o AS (
  SELECT *, CASE WHEN label = 1 AND prediction = 1 THEN 'TP' WHEN label = 0 AND prediction = 1 THEN 'FP'
       WHEN label = 1 AND prediction = 0 THEN 'FN' ELSE 'TN' END AS outcome FROM pred
)
SELECT model, date, outcome, COUNT(*) AS n,
  LIST({'latitude': latitude, 'longitude': longitude} ORDER BY latitude DESC, longitude ASC) AS cells
FROM o GROUP BY model, date, outcome
