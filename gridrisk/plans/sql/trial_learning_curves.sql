WITH e AS (
  SELECT study, trial_id, UNNEST(observations) AS value, UNNEST(generate_series(0, len(observations) - 1)) AS step
  FROM tuning_trials WHERE len(observations) > 0
)
SELECT study, trial_id, CAST(step AS INTEGER) AS step, value,
  MAX(value) OVER (PARTITION BY study, trial_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM e
