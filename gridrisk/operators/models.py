"""Model storage and scoring helpers shared by the training jobs."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.sources.store import checkpoint_dir, fingerprint, is_complete, path_exists

# Settings of every forest and boosted-tree fit. Tree learners grow one level per pass
# over the data and split as many nodes per pass as the per-task statistics buffer
# holds; a 1 GB buffer and cached node ids (rows keep their current node instead of
# being routed down every tree again) cut the passes of deep forests by about half.
TREE_SETTINGS = {"cacheNodeIds": True, "maxMemoryInMB": 1024}


def model_location(spark: SparkSession, name: str, data_dir: str, out_dir: str | None = None) -> str:
    if out_dir:
        return f"{out_dir.rstrip('/')}/models/{name}"
    return f"{checkpoint_dir(spark)}/gridrisk/models/{fingerprint(spark, data_dir)}/{name}"


def spread_for_fitting(train: DataFrame, min_rows_per_task: int = 2000, max_rows_per_task: int = 500_000) -> DataFrame:
    """The training rows dealt evenly over the session's cores, or over more tasks if they are many.

    Iterative learners pass over every partition of their input at each step, and tree
    learners also ship a statistics buffer per partition and pass. An input left in a
    few uneven partitions (as a small stored table often is) idles most cores; one cut
    into tiny partitions spends its time on the buffers. The rows are dealt round-robin
    into ``min(cores, rows / min_rows_per_task)`` partitions, at least one. A session that
    starts with few cores still gets no partition above ``max_rows_per_task``.
    """
    n = train.count()
    cores = train.sparkSession.sparkContext.defaultParallelism
    return train.repartition(max(1, math.ceil(n / max_rows_per_task), min(cores, math.ceil(n / min_rows_per_task))))


def fit_or_load(pipeline, train: DataFrame, path: str) -> PipelineModel:
    """Fit and save a pipeline unless a saved fit exists at ``path``."""
    spark = train.sparkSession
    if path_exists(spark, f"{path}/metadata"):
        return PipelineModel.load(path)
    model = pipeline.fit(spread_for_fitting(train))
    model.write().overwrite().save(path)
    return model


def positive_probability(col: str = "probability") -> Column:
    """P(class 1) from a probability vector column."""
    return vector_to_array(F.col(col))[1]


def score_store_location(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    if out_dir:
        return f"{out_dir.rstrip('/')}/scores"
    return f"{checkpoint_dir(spark)}/gridrisk/scores/{fingerprint(spark, data_dir)}"


def store_scores(scores: DataFrame, model: str, path: str) -> DataFrame:
    """Write one model's scores (date, latitude, longitude, label, score) to the score
    store partitioned by model, replacing only that model's partition."""
    (scores.select("date", "latitude", "longitude", F.col("fire").alias("label"), "score")
     .withColumn("model", F.lit(model))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model").parquet(path))
    spark = scores.sparkSession
    return spark.read.parquet(path).where(F.col("model") == model)


def stored_scores_complete(spark: SparkSession, path: str) -> bool:
    return is_complete(spark, path)
