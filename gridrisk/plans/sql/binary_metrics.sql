WITH pred AS (
  SELECT *, CAST(score > (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS INTEGER) AS prediction, (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS threshold
  FROM model_scores
),
c AS (
  SELECT model, COUNT(*) AS rows,
    SUM(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END)::DOUBLE AS tp,
    SUM(CASE WHEN label = 0 AND prediction = 1 THEN 1 ELSE 0 END)::DOUBLE AS fp,
    SUM(CASE WHEN label = 1 AND prediction = 0 THEN 1 ELSE 0 END)::DOUBLE AS fn,
    SUM(CASE WHEN label = 0 AND prediction = 0 THEN 1 ELSE 0 END)::DOUBLE AS tn
  FROM pred GROUP BY model
), m AS (
  SELECT model, rows, (tp + tn) / rows AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT model, CAST(rows AS BIGINT) AS rows, accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
