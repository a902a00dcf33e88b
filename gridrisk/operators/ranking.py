"""Repeatable random order, global ranks and running sums without a single-task window.

A window with no partition (or partitioned by a 0/1 label) sorts everything in one or
two tasks. Instead the sort key is cut into ordered buckets: each bucket is counted,
the counts give every bucket its offset, and the window then runs inside each bucket.
The bucket counts are the only thing gathered per partition, and their number is
bounded by the bucketing, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.sources.store import ensure_checkpoint_dir

HASH_BUCKETS_HEX_DIGITS = 3  # 4096 buckets of a uniform hash


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def key_text(keys: Sequence) -> Column:
    """Stable text of a row key: integers and ISO dates as they print, doubles with
    exact shortest text. Used as hash input so that the hash ignores partitioning."""
    parts = []
    for k in _cols(keys):
        parts.append(F.coalesce(k.cast("string"), F.lit("∅")))
    return F.concat_ws("|", *parts)


def seeded_hash(seed: int, keys: Sequence) -> Column:
    """Hex md5 of the seed and the key: a repeatable, partition-independent random order."""
    return F.md5(F.concat_ws("#", F.lit(str(seed)), key_text(keys)))


def hash_bucket(h: Column) -> Column:
    """Bucket of a hex hash that respects its order (its first hex digits)."""
    return F.conv(F.substring(h, 1, HASH_BUCKETS_HEX_DIGITS), 16, 10).cast("int")


def global_rank(
    df: DataFrame,
    order: Sequence,
    bucket: Column,
    partition_by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: row number 1..n within each partition in the given total order.

    ``bucket`` must be monotone in the order: a row in a lower bucket always comes
    first. Rows are numbered inside (partition, bucket) windows and shifted by the
    number of rows in the lower buckets of the same partition.
    """
    part = list(partition_by)
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    below = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*part, "_bucket", F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_offset"))
    joined = b.join(offsets, on=[*part, "_bucket"], how="inner")
    inside = Window.partitionBy(*part, "_bucket").orderBy(*_cols(order))
    return joined.withColumn(name, (F.row_number().over(inside) + F.col("_offset")).cast("long")).drop(
        "_bucket", "_offset"
    )


def hash_rank(
    df: DataFrame,
    seed: int,
    keys: Sequence,
    partition_by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Seeded random permutation 1..n of the rows within each partition."""
    h = seeded_hash(seed, keys)
    tmp = df.withColumn("_h", h)
    return global_rank(tmp, ["_h", *keys], hash_bucket(F.col("_h")), partition_by, name).drop("_h")


def running_sums(
    df: DataFrame,
    order: Sequence,
    bucket: Column,
    values: Sequence[str],
    partition_by: Sequence[str] = (),
    suffix: str = "_cum",
) -> DataFrame:
    """Inclusive running sums of ``values`` in the given order within each partition.

    Same bucket scheme as :func:`global_rank`; ``order`` must be a total order.
    """
    part = list(partition_by)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*part, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    below = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *part, "_bucket", *[F.coalesce(F.sum(f"_t_{v}").over(below), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    joined = b.join(offsets, on=[*part, "_bucket"], how="inner")
    inside = Window.partitionBy(*part, "_bucket").orderBy(*_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return joined.withColumns(
        {f"{v}{suffix}": F.sum(v).over(inside) + F.col(f"_o_{v}") for v in values}
    ).drop("_bucket", *[f"_o_{v}" for v in values])


def ranges(df: DataFrame, order: Sequence) -> DataFrame:
    """Add ``range``, a bucket number that ascends with ``order``.

    Spark samples the rows and cuts the order where about equally many lie on each side, so
    values that crowd together spread over as many ranges as their number asks for. The rows
    are checkpointed: another run could cut elsewhere.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*_cols(order)).withColumn("range", F.spark_partition_id()).checkpoint()


def date_bucket(date_col: str = "date") -> Column:
    """Bucket of a date that respects date order: days since 1970-01-01."""
    return F.unix_date(F.col(date_col))
