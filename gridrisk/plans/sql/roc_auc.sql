WITH pos AS (SELECT model, score FROM model_scores WHERE label = 1),
neg AS (SELECT model, score FROM model_scores WHERE label = 0),
tot AS (
  SELECT model, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS positives,
    SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS negatives FROM model_scores GROUP BY model
), wins AS (
  SELECT p.model, SUM(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS w
  FROM pos p JOIN neg n ON p.model = n.model GROUP BY p.model
)
SELECT t.model, CAST(t.positives AS BIGINT) AS positives, CAST(t.negatives AS BIGINT) AS negatives,
  CASE WHEN t.positives = 0 OR t.negatives = 0 THEN NULL ELSE w.w / (t.positives * t.negatives) END AS auc
FROM tot t LEFT JOIN wins w USING (model)
