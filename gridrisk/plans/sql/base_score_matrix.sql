SELECT k.latitude, k.longitude, k.date,
  (SELECT MAX(label) FROM model_scores x WHERE x.latitude = k.latitude AND x.longitude = k.longitude AND x.date = k.date) AS label,
  (SELECT MAX(score) FROM model_scores x WHERE x.model = 'ann' AND x.latitude = k.latitude AND x.longitude = k.longitude AND x.date = k.date) AS ann_Prediction,
  (SELECT MAX(score) FROM model_scores x WHERE x.model = 'lstm' AND x.latitude = k.latitude AND x.longitude = k.longitude AND x.date = k.date) AS lstm_Prediction,
  (SELECT MAX(score) FROM model_scores x WHERE x.model = 'rf' AND x.latitude = k.latitude AND x.longitude = k.longitude AND x.date = k.date) AS rf_Prediction,
  (SELECT MAX(score) FROM model_scores x WHERE x.model = 'svm' AND x.latitude = k.latitude AND x.longitude = k.longitude AND x.date = k.date) AS svm_Prediction,
  (SELECT MAX(score) FROM model_scores x WHERE x.model = 'xgb' AND x.latitude = k.latitude AND x.longitude = k.longitude AND x.date = k.date) AS xgb_Prediction,
  (SELECT MAX(score) FROM model_scores x WHERE x.model = 'logreg_stack' AND x.latitude = k.latitude AND x.longitude = k.longitude AND x.date = k.date) AS logreg_stack_Prediction,
  (SELECT MAX(score) FROM model_scores x WHERE x.model = 'rf_stack' AND x.latitude = k.latitude AND x.longitude = k.longitude AND x.date = k.date) AS rf_stack_Prediction,
  (SELECT MAX(score) FROM model_scores x WHERE x.model = 'transformer' AND x.latitude = k.latitude AND x.longitude = k.longitude AND x.date = k.date) AS transformer_Prediction
FROM (SELECT DISTINCT latitude, longitude, date FROM model_scores) k
