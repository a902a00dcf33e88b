WITH tot AS (
  SELECT model, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS positives FROM model_scores GROUP BY model
), pts AS (
  SELECT DISTINCT s.model, s.score AS threshold,
    (SELECT COUNT(*) FROM model_scores x WHERE x.model = s.model AND x.score >= s.score AND x.label = 1) AS tp,
    (SELECT COUNT(*) FROM model_scores x WHERE x.model = s.model AND x.score >= s.score) AS pp
  FROM model_scores s
), curve AS (
  SELECT p.model, p.threshold, p.tp::DOUBLE / p.pp AS precision,
    CASE WHEN t.positives = 0 THEN NULL ELSE p.tp::DOUBLE / t.positives END AS recall, 0 AS anchor
  FROM pts p JOIN tot t USING (model)
  UNION ALL
  SELECT model, NULL, 1.0, CASE WHEN positives = 0 THEN NULL ELSE 0.0 END, 1 FROM tot
), ordered AS (
  SELECT *, LAG(precision) OVER w AS p0, LAG(recall) OVER w AS r0
  FROM curve WINDOW w AS (PARTITION BY model ORDER BY anchor DESC, threshold DESC)
)
SELECT model, 'point' AS kind, threshold, precision, recall, NULL::DOUBLE AS value FROM curve
UNION ALL
SELECT model, 'auc', NULL, NULL, NULL, SUM((recall - r0) * (precision + p0) / 2) FROM ordered GROUP BY model
