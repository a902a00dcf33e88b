WITH r AS (
  SELECT study, trial_id, score, best_step, ROW_NUMBER() OVER (PARTITION BY study ORDER BY score DESC, trial_id) AS rank
  FROM tuning_trials WHERE status = 'COMPLETED' AND score IS NOT NULL
)
SELECT study, trial_id, CAST(rank AS INTEGER) AS rank, score, best_step FROM r WHERE rank <= 1
