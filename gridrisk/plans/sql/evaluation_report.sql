WITH pred AS (
  SELECT *, CAST(score > (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS INTEGER) AS prediction, (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS threshold
  FROM model_scores
),
o AS (
  SELECT model, latitude, longitude,
    CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END AS tp, CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END AS fp,
    CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END AS fn, CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END AS tn
  FROM pred
), g AS (
  SELECT model, latitude, longitude, SUM(tp) AS tp, SUM(fp) AS fp, SUM(fn) AS fn, SUM(tn) AS tn, COUNT(*) AS rows
  FROM o GROUP BY model, latitude, longitude
  UNION ALL
  SELECT model, NULL, NULL, SUM(tp), SUM(fp), SUM(fn), SUM(tn), COUNT(*) FROM o GROUP BY model
)
SELECT model, latitude, longitude, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
  CAST(tn AS BIGINT) AS tn, CAST(rows AS BIGINT) AS rows, (fp + fn)::DOUBLE / rows AS error_rate
FROM g
