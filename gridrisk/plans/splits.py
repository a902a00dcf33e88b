"""Split and resampling jobs over the sampled and the full panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrisk.functions.calendar import season_position_key
from gridrisk.operators.ranking import global_rank, hash_rank
from gridrisk.operators.splits import class_counts, date_order_rank, floor_share, stratified_quotas
from gridrisk.plans.panel import HOLDOUT_START, history_features, training_sample

DAY_KEY = ["date", "latitude", "longitude"]
SEED = 42


def holdout_split_column(cut: str = HOLDOUT_START) -> F.Column:
    return F.when(F.col("date") >= F.lit(cut).cast("date"), "validation").otherwise("train")


def temporal_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows from 2019 on are the validation holdout, earlier rows are for training."""
    s = training_sample(spark, data_dir)
    return s.select(*DAY_KEY, "fire", holdout_split_column().alias("split"))


def stratified_test_split(spark: SparkSession, data_dir: str, share: float = 0.33, seed: int = SEED) -> DataFrame:
    """Pre-2019 rows: exactly ceil(share * n) test rows shared among the classes in
    proportion, the rest train; 2019 rows are validation."""
    s = training_sample(spark, data_dir).select(*DAY_KEY, "fire")
    early = s.where(F.col("date") < F.lit(HOLDOUT_START).cast("date"))
    quotas = stratified_quotas(early, "fire", share)
    ranked = hash_rank(early, seed, DAY_KEY, ["fire"], "_rank").join(quotas.select("fire", "_quota"), "fire")
    early_split = ranked.select(*DAY_KEY, "fire",
                                F.when(F.col("_rank") <= F.col("_quota"), "test").otherwise("train").alias("split"))
    late = s.where(F.col("date") >= F.lit(HOLDOUT_START).cast("date")).withColumn("split", F.lit("validation"))
    return early_split.unionByName(late)


def temporal_three_way_split(spark: SparkSession, data_dir: str, test_start: str = "2013-01-01",
                             validation_start: str = HOLDOUT_START) -> DataFrame:
    """Train before 2013, test 2013 to 2018, validation from 2019, each numbered in
    seasonal order (month, then year, then date and cell)."""
    s = training_sample(spark, data_dir).select(*DAY_KEY, "fire")
    split = (F.when(F.col("date") < F.lit(test_start).cast("date"), "train")
             .when(F.col("date") < F.lit(validation_start).cast("date"), "test").otherwise("validation"))
    s = s.withColumn("split", split)
    order = [season_position_key("date"), *DAY_KEY]
    bucket = F.struct(season_position_key("date"), F.col("date"), F.col("latitude"))
    return global_rank(s, order, bucket, ["split"], "position").select(
        *DAY_KEY, "fire", "split", "position")


def per_class_chronological_split(spark: SparkSession, data_dir: str,
                                  shares: tuple[float, float, float] = (0.6, 0.2, 0.2)) -> DataFrame:
    """Each class in date order: first int(0.6 n_c) train, next int(0.2 n_c) test, next
    int(0.2 n_c) validation; the few rows left over are absent."""
    s = training_sample(spark, data_dir).select(*DAY_KEY, "fire")
    ranked = date_order_rank(s, ["fire"], "_rank").join(class_counts(s, "fire"), "fire")
    a = floor_share(F.col("_nc"), shares[0])
    b = a + floor_share(F.col("_nc"), shares[1])
    c = b + floor_share(F.col("_nc"), shares[2])
    split = (F.when(F.col("_rank") <= a, "train").when(F.col("_rank") <= b, "test")
             .when(F.col("_rank") <= c, "validation"))
    return ranked.withColumn("split", split).where(F.col("split").isNotNull()).select(*DAY_KEY, "fire", "split")


def chronological_split(spark: SparkSession, data_dir: str, train_share: float = 0.7,
                        test_share: float = 0.3) -> DataFrame:
    """First int(0.7 n) rows by date are train, the next int(0.3 n) test."""
    s = training_sample(spark, data_dir).select(*DAY_KEY, "fire")
    n = s.select(F.count(F.lit(1))).scalar()
    ranked = date_order_rank(s, (), "_rank")
    a = floor_share(n, train_share)
    b = a + floor_share(n, test_share)
    split = F.when(F.col("_rank") <= a, "train").when(F.col("_rank") <= b, "test")
    return ranked.withColumn("split", split).where(F.col("split").isNotNull()).select(*DAY_KEY, "fire", "split")


def random_split(spark: SparkSession, data_dir: str, shares: tuple[float, float] = (0.7, 0.9),
                 seed: int = SEED) -> DataFrame:
    """Seeded random order; positions up to int(0.7 n) train, up to int(0.9 n) test, the
    rest validation."""
    s = training_sample(spark, data_dir).select(*DAY_KEY, "fire")
    n = s.select(F.count(F.lit(1))).scalar()
    ranked = hash_rank(s, seed, DAY_KEY, (), "_rank")
    split = (F.when(F.col("_rank") <= floor_share(n, shares[0]), "train")
             .when(F.col("_rank") <= floor_share(n, shares[1]), "test").otherwise("validation"))
    return ranked.select(*DAY_KEY, "fire", split.alias("split"))


def balanced_class_sample(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """All rows of the rarer class and as many seeded-random rows of the other."""
    s = training_sample(spark, data_dir)
    n = class_counts(s, "fire").select(F.min("_nc")).scalar()
    ranked = hash_rank(s, seed, DAY_KEY, ["fire"], "_rank")
    return ranked.where(F.col("_rank") <= n).select(*s.columns)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Pre-2019 sampled rows in k class-balanced folds (sizes within a class differ by at most 1)."""
    s = training_sample(spark, data_dir).select(*DAY_KEY, "fire")
    early = s.where(F.col("date") < F.lit(HOLDOUT_START).cast("date"))
    return fold_column(early, k, seed).select(*DAY_KEY, "fire", "fold")


def fold_column(rows: DataFrame, k: int = 5, seed: int = SEED, label: str = "fire") -> DataFrame:
    """Add ``fold``: (seeded rank within the class - 1) mod k."""
    ranked = hash_rank(rows, seed, DAY_KEY, [label], "_rank")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class weights of the pre-2019 full panel: balanced n / (2 n_c), inverse n / n_c,
    and scale_pos (n_0 / n_1 for class 1, 1 for class 0)."""
    h = history_features(spark, data_dir)
    early = h.where(F.col("date") < F.lit(HOLDOUT_START).cast("date"))
    counts = early.groupBy("fire").agg(F.count(F.lit(1)).alias("rows"))
    n = early.select(F.count(F.lit(1))).scalar()
    n0 = early.select(F.count_if(F.col("fire") == 0)).scalar()
    n1 = early.select(F.count_if(F.col("fire") == 1)).scalar()
    return counts.select(
        "fire", "rows",
        F.try_divide(n.cast("double"), 2 * F.col("rows")).alias("balanced"),
        F.try_divide(n.cast("double"), F.col("rows")).alias("inverse"),
        F.when(F.col("fire") == 1, F.try_divide(n0.cast("double"), n1)).otherwise(F.lit(1.0)).alias("scale_pos"))


def seeded_shuffle(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """A repeatable random permutation 1..n of the full panel's rows."""
    h = history_features(spark, data_dir).select(*DAY_KEY)
    return hash_rank(h, seed, DAY_KEY, (), "position")
