WITH pred AS (
  SELECT *, CAST(score > (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS INTEGER) AS prediction, (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS threshold
  FROM model_scores
),
classes AS (SELECT * FROM (VALUES (0), (1)) t(c)),
per AS (
  SELECT p.model, k.c,
    SUM(CASE WHEN p.prediction = k.c AND p.label = k.c THEN 1 ELSE 0 END)::DOUBLE AS hit,
    SUM(CASE WHEN p.prediction = k.c THEN 1 ELSE 0 END)::DOUBLE AS predicted,
    SUM(CASE WHEN p.label = k.c THEN 1 ELSE 0 END)::DOUBLE AS support,
    COUNT(*)::DOUBLE AS n
  FROM pred p CROSS JOIN classes k GROUP BY p.model, k.c
), m AS (
  SELECT model, c, support, n,
    CASE WHEN predicted = 0 THEN 0.0 ELSE hit / predicted END AS precision,
    CASE WHEN support = 0 THEN 0.0 ELSE hit / support END AS recall
  FROM per
), f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m
)
SELECT model, CAST(c AS VARCHAR) AS class_name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model, 'macro avg', AVG(precision), AVG(recall), AVG(f1), CAST(MAX(n) AS BIGINT) FROM f GROUP BY model
UNION ALL
SELECT model, 'weighted avg', SUM(precision * support) / MAX(n), SUM(recall * support) / MAX(n),
  SUM(f1 * support) / MAX(n), CAST(MAX(n) AS BIGINT) FROM f GROUP BY model
