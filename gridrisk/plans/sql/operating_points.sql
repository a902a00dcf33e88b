WITH curve AS (  WITH pts AS (
    SELECT DISTINCT s.model, s.score AS threshold,
      (SELECT COUNT(*) FROM model_scores x WHERE x.model = s.model AND x.score >= s.score AND x.label = 1) AS tp,
      (SELECT COUNT(*) FROM model_scores x WHERE x.model = s.model AND x.score >= s.score AND x.label = 0) AS fp
    FROM model_scores s
  ), seq AS (
    SELECT *, LAG(tp) OVER w AS ptp, LEAD(tp) OVER w AS ntp, LAG(fp) OVER w AS pfp, LEAD(fp) OVER w AS nfp
    FROM pts WINDOW w AS (PARTITION BY model ORDER BY threshold DESC)
  ), kept AS (
    SELECT model, threshold, tp, fp FROM seq
    WHERE ptp IS NULL OR ntp IS NULL OR (nfp - 2 * fp + pfp) <> 0 OR (ntp - 2 * tp + ptp) <> 0
    UNION ALL
    SELECT DISTINCT model, 'Infinity'::DOUBLE, 0, 0 FROM model_scores
  ), tot AS (
    SELECT model, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
    FROM model_scores GROUP BY model
  )
  SELECT k.model, k.threshold,
    CASE WHEN t.neg = 0 THEN NULL ELSE k.fp::DOUBLE / t.neg END AS fpr,
    CASE WHEN t.pos = 0 THEN NULL ELSE k.tp::DOUBLE / t.pos END AS tpr
  FROM kept k JOIN tot t USING (model)
), targets AS (SELECT DISTINCT model, (CASE model WHEN 'ann' THEN 0.5 WHEN 'lstm' THEN 0.9 WHEN 'rf' THEN 0.5 WHEN 'svm' THEN 0.5 WHEN 'xgb' THEN 0.5 WHEN 'logreg_stack' THEN 0.9 WHEN 'rf_stack' THEN 0.8 WHEN 'transformer' THEN 0.5 ELSE 0.5 END) AS target FROM model_scores)
SELECT c.model, t.target, ARG_MIN(c.threshold, (ABS(c.threshold - t.target), -c.threshold)) AS threshold,
  ARG_MIN(c.fpr, (ABS(c.threshold - t.target), -c.threshold)) AS fpr,
  ARG_MIN(c.tpr, (ABS(c.threshold - t.target), -c.threshold)) AS tpr
FROM curve c JOIN targets t USING (model) GROUP BY c.model, t.target
