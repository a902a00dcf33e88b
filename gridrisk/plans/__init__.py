"""The jobs. Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds
the input tables as ``{table}.parquet``, and returns its result as a DataFrame."""
