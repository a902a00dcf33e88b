WITH s AS (
  SELECT model, CAST(date_trunc('month', date) AS DATE) AS month, label, score
  FROM model_scores WHERE model IS NOT NULL AND date IS NOT NULL
), tot AS (
  SELECT model, month, COUNT(*) AS scored_rows,
    SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS positives,
    SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS negatives,
    AVG(score) AS mean_score
  FROM s GROUP BY model, month
), wins AS (
  SELECT p.model, p.month,
    SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
  FROM s p JOIN s n ON p.model = n.model AND p.month = n.month AND p.label = 1 AND n.label = 0
  GROUP BY p.model, p.month
)
SELECT t.model, t.month, CAST(t.scored_rows AS BIGINT) AS scored_rows, CAST(t.positives AS BIGINT) AS positives,
  CAST(t.negatives AS BIGINT) AS negatives, CAST(t.positives AS DOUBLE) / t.scored_rows AS positive_rate,
  t.mean_score,
  CASE WHEN t.positives = 0 OR t.negatives = 0 THEN NULL ELSE w.w / (t.positives * t.negatives) END AS auc
FROM tot t LEFT JOIN wins w ON t.model = w.model AND t.month = w.month
