WITH s AS (
  SELECT model, label::DOUBLE AS y, score, LEAST(GREATEST(score, 1e-7), 1 - 1e-7) AS p FROM model_scores
), a AS (
  SELECT model,
    AVG(-(y * LN(p) + (1 - y) * LN(1 - p))) AS log_loss,
    AVG(CASE WHEN (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy,
    SUM(ROUND_EVEN(LEAST(GREATEST(y * score, 0), 1), 0)) AS tp,
    SUM(ROUND_EVEN(LEAST(GREATEST(score, 0), 1), 0)) AS pp,
    SUM(ROUND_EVEN(LEAST(GREATEST(y, 0), 1), 0)) AS ap
  FROM s GROUP BY model
), m AS (SELECT model, log_loss, accuracy, tp / (pp + 1e-7) AS precision, tp / (ap + 1e-7) AS recall FROM a)
SELECT *, 2 * precision * recall / (precision + recall + 1e-7) AS f1 FROM m
