"""Feature preparation as persistable ``pyspark.ml`` stages built from column expressions.

The fitted state of each stage is small (a mean and deviation per column, a category
list) and comes from one aggregation over the training rows; transforming is a
projection, so preparation never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.functions.text import truncate_code

# Feature lists of the panel models.
CORE = ["DMC", "BUI", "FWI", "FFMC", "global_noon_LST_2m_temperature", "global_noon_LST_relative_humidity",
        "24hr_max_temperature"]
WIDE = CORE + ["latitude", "global_noon_LST_2m_temperature_1dayLag", "global_noon_LST_2m_temperature_2dayLag",
               "24hr_max_temperature_1dayLag", "high_vegetation_cover", "low_vegetation_cover",
               "24hr_accumulated_precipitation"]
LEAF = "leaf_area_index_high_vegetation"
SLOPE = "slope_of_sub_gridscale_orography"
VEG_TYPE = "type_of_high_vegetation"
DAY_OF_YEAR = "day_of_the_year"
FOREST_FEATURES = CORE + ["latitude", "longitude", "global_noon_LST_2m_temperature_1dayLag", LEAF, SLOPE]
NETWORK_SCALED = WIDE + ["fire_count_past_3Days", "fire_count_past_30Days", DAY_OF_YEAR]
BOOSTING_SCALED = WIDE + ["fire_count_past_10Days", DAY_OF_YEAR]
SVM_SCALED = CORE + ["fire_count_past_3Days", DAY_OF_YEAR]


class Standardizer(Estimator, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Scale columns to ``(x - mean) / population deviation`` of the training rows; a
    constant column is divided by 1. Output: one array<double> column."""

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        cols = self.getInputCols()
        aggs = [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
        aggs += [F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]
        row = dataset.agg(*aggs).first()
        means = [float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
        stds = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(cols))]
        return StandardizerModel(inputCols=cols, outputCol=self.getOutputCol(), means=means, stds=stds)


class StandardizerModel(Model, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population deviations (0 replaced by 1)",
                 TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m, s = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        scaled = [(F.col(c).cast("double") - mu) / sd for c, mu, sd in zip(self.getInputCols(), m, s)]
        return dataset.withColumn(self.getOutputCol(), F.array(*scaled))


class CategoryIndicator(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """One-hot encoding of an integer-truncated category code over the sorted categories
    seen in training; an unseen code stops the job."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryIndicatorModel":
        code = truncate_code(self.getInputCol())
        row = dataset.where(F.col(self.getInputCol()).isNotNull()).agg(
            F.array_sort(F.collect_set(code)).alias("c")).first()
        return CategoryIndicatorModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                      categories=[int(x) for x in (row["c"] or [])])


class CategoryIndicatorModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    categories = Param(Params._dummy(), "categories", "sorted training categories", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, categories=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getCategories(self) -> list[int]:
        return self.getOrDefault(self.categories)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cats = self.getCategories()
        code = truncate_code(self.getInputCol())
        unseen = F.raise_error(F.concat(F.lit(f"unseen category in {self.getInputCol()}: "),
                                        code.cast("string")))
        onehot = F.array(*[(code == c).cast("int") for c in cats])
        checked = F.when(code.isin(cats), onehot).otherwise(unseen.cast("array<int>"))
        return dataset.withColumn(self.getOutputCol(), checked)


class ArrayAssembler(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Concatenate numeric and array columns into one array<double>, in the given order."""

    @keyword_only
    def __init__(self, inputCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        types = dict(dataset.dtypes)
        parts = []
        for c in self.getInputCols():
            if types[c].startswith("array"):
                parts.append(F.transform(F.col(c), lambda x: x.cast("double")))
            else:
                parts.append(F.array(F.col(c).cast("double")))
        return dataset.withColumn(self.getOutputCol(), F.concat(*parts))


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """array<double> to an ML vector column for the Spark ML learners."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from pyspark.ml.functions import array_to_vector
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.col(self.getInputCol())))


def day_of_year_stage() -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, dayofyear(date) AS {DAY_OF_YEAR} FROM __THIS__")


def preparation(scaled: Sequence[str], one_hot: str | None = VEG_TYPE,
                passthrough: Sequence[str] = (LEAF, SLOPE), output: str = "features_array") -> Pipeline:
    """Day of year, then standardized columns, one-hot category, pass-through columns,
    assembled in that order into ``output`` (array) and ``features`` (vector)."""
    stages = [day_of_year_stage(), Standardizer(inputCols=list(scaled), outputCol="_scaled")]
    parts = ["_scaled"]
    if one_hot:
        stages.append(CategoryIndicator(inputCol=one_hot, outputCol="one_hot"))
        parts.append("one_hot")
    parts += list(passthrough)
    stages += [ArrayAssembler(inputCols=parts, outputCol=output), ArrayToVector(inputCol=output, outputCol="features")]
    return Pipeline(stages=stages)


def feature_names(scaled: Sequence[str], categories: Sequence[int], one_hot: str | None = VEG_TYPE,
                  passthrough: Sequence[str] = (LEAF, SLOPE)) -> list[str]:
    names = list(scaled)
    if one_hot:
        names += [f"{one_hot}={c}" for c in categories]
    return names + list(passthrough)


def anova_f(rows: DataFrame, features: Sequence[str], label: str = "fire") -> DataFrame:
    """One-way ANOVA F per feature between the label classes:
    (between-class SS / (k - 1)) / (within-class SS / (n - k)); null when the
    within-class SS is 0. Per-class count, mean and variance come from one aggregation."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    lv = rows.select(F.col(label).alias("_y"), F.inline(cells)).where(F.col("value").isNotNull())
    per = lv.groupBy("feature", "_y").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                          F.var_pop("value").alias("var"))
    tot = per.groupBy("feature").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
        F.count(F.lit(1)).alias("k"), F.sum(F.col("n") * F.col("var")).alias("ssw"))
    j = per.join(tot.select("feature", "grand"), "feature")
    ssb = j.groupBy("feature").agg(F.sum(F.col("n") * F.pow(F.col("mean") - F.col("grand"), 2)).alias("ssb"))
    out = tot.join(ssb, "feature").select(
        "feature", F.when(F.col("ssw") > 0, (F.col("ssb") / (F.col("k") - 1))
                          / (F.col("ssw") / (F.col("n") - F.col("k")))).alias("f_stat"))
    return out


class FunctionStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A caller's own step in a pipeline: a function from DataFrame to DataFrame.

    The function is saved by its import name ("module:function"), so it must be defined at the
    top of a module that can also be imported where the pipeline is loaded."""

    function = Param(Params._dummy(), "function", "import name, module:function", TypeConverters.toString)

    @keyword_only
    def __init__(self, function=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, function: Callable[[DataFrame], DataFrame]) -> "FunctionStage":
        stage = cls(function=f"{function.__module__}:{function.__qualname__}")
        if stage._found() is not function:
            raise ValueError(f"{stage.getOrDefault(stage.function)} can't be imported by name")
        return stage

    def _found(self) -> Callable[[DataFrame], DataFrame] | None:
        module, _, name = self.getOrDefault(self.function).partition(":")
        return getattr(import_module(module), name, None)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._found()(dataset)
