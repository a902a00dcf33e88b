SELECT study, trial_id, TRY_CAST((list_filter(hyperparameters, lambda x: x.name = 'units_1'))[1].value AS INTEGER) AS units_1, TRY_CAST((list_filter(hyperparameters, lambda x: x.name = 'units_2'))[1].value AS INTEGER) AS units_2,
  (list_filter(hyperparameters, lambda x: x.name = 'activation'))[1].value AS activation,
  CASE lower(trim((list_filter(hyperparameters, lambda x: x.name = 'dropout'))[1].value)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS dropout,
  TRY_CAST((list_filter(hyperparameters, lambda x: x.name = 'learning_rate'))[1].value AS DOUBLE) AS learning_rate, TRY_CAST((list_filter(hyperparameters, lambda x: x.name = 'tuner/epochs'))[1].value AS INTEGER) AS epochs,
  status, score, CAST(len(observations) AS INTEGER) AS n_steps
FROM tuning_trials
