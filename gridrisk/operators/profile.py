"""Descriptive statistics as aggregations: null profiles, cross tables, shares,
histograms, column summaries and interquartile outliers."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.sources.store import ensure_checkpoint_dir


def null_profile(df: DataFrame, columns: Sequence[str], group: Column | None = None) -> DataFrame:
    """Non-null and null counts per column, for the whole table (group null) and, when
    ``group`` is given, per group value. One pass with grouping sets."""
    aggs = [F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(columns)] + [F.count(F.lit(1)).alias("_rows")]
    if group is None:
        g = df.agg(*aggs).withColumn("group", F.lit(None).cast("string"))
    else:
        g = df.withColumn("group", group).groupingSets([["group"], []], "group").agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{i}").alias("non_null"))
                      for i, c in enumerate(columns)])
    return g.select("group", "_rows", F.inline(cells)).select(
        "column_name", "group", F.col("non_null").cast("long").alias("non_null"),
        (F.col("_rows") - F.col("non_null")).cast("long").alias("nulls"))


def crosstab_full(df: DataFrame, row: str, col: str, count_name: str = "n") -> DataFrame:
    """Counts for every pair of a ``row`` value and a ``col`` value occurring in ``df``,
    zeros included, in long form. Null keys are dropped first.

    Counted by both keys; the zeros come from pairing the two lists of distinct values,
    which are category names.
    """
    kept = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = kept.groupBy(row, col).agg(F.count(F.lit(1)).alias(count_name))
    lists = counts.agg(F.collect_set(row).alias("_rows"), F.collect_set(col).alias("_cols"))
    pairs = lists.select(F.explode("_rows").alias(row), "_cols").select(row, F.explode("_cols").alias(col))
    return pairs.join(counts, [row, col], "left").select(
        row, col, F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))


def category_shares(df: DataFrame, category: str, count_name: str = "n") -> DataFrame:
    """Count, percent of the non-null total and rank (largest first, ties by value) per
    non-null category. The window runs over the grouped table: one row per category."""
    counts = df.where(F.col(category).isNotNull()).groupBy(category).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col(count_name).desc(), F.col(category)))
    return counts.select(category, F.col(count_name).cast("long").alias(count_name),
                         (F.lit(100.0) * F.col(count_name) / total).alias("percent"),
                         rank.cast("int").alias("rank"))


def equal_width_bins(values: DataFrame, value: str, n_bins: int, lo: Column, hi: Column) -> DataFrame:
    """Histogram with ``n_bins`` equal bins on [lo, hi], the last bin closed, values
    outside dropped; empty bins give 0. ``lo`` and ``hi`` may be columns of a one-row
    statistics table already joined to ``values``. Edges are ``lo + i * (hi - lo) / n``;
    a value on an inner edge goes to the upper bin.
    """
    width = (hi - lo) / n_bins
    x = F.col(value)
    guess = F.floor((x - lo) / width).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(n_bins - 1))
    # Correct a guess that rounding put one bin off, comparing with the edges themselves.
    idx = (F.when(x < lo + guess * width, guess - 1)
           .when((x >= lo + (guess + 1) * width) & (guess < n_bins - 1), guess + 1)
           .otherwise(guess))
    inside = (x >= lo) & (x <= hi)
    return values.where(inside).select(idx.alias("bin"))


def bins_frame(spark, n_bins: int) -> DataFrame:
    return spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows for the given numeric columns, values as double."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                      for c in columns])
    return df.select(F.inline(cells))


def exact_quantiles(values: DataFrame, group: Sequence[str], value: str, probs: Sequence[float],
                    grid: int = 1000, accuracy: int = 100_000, small: int = 10_000) -> DataFrame:
    """Exact quantiles per group, linearly interpolated between order statistics
    (position ``(n - 1) p``), as ``_q`` (an array in the order of ``probs``) next to the
    group columns; groups without values are absent.

    Nothing holds a group's values in one place. Each needed order statistic narrows a
    value range that contains it: bounded-memory approximate quantiles of the range give
    a candidate bracket, one exact counting pass checks that the rank lies in it (else
    the bracket widens for the next step) and the bracket becomes the new range, about
    ``grid / 3`` times smaller in rows whatever the distribution. When the check fails or
    the bracket is the whole range, the same pass splits the range at its midpoint and
    keeps the side holding the rank, so every step shrinks every open range. A range of
    one value is done; a range of at most ``small`` rows is ranked with a window per
    order statistic.
    Every pass is an aggregation combined map-side. For few groups (the profiled
    columns): the table of ranges, one row per group and order statistic, is broadcast.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    g = list(group) or ["_all"]
    src = values.withColumn("_all", F.lit(0)) if not group else values
    v = src.where(F.col(value).isNotNull()).select(*g, F.col(value).cast("double").alias("_v"))
    base = v.groupBy(*g).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_a"), F.max("_v").alias("_b"))
    positions = []
    for p in probs:
        positions += [F.floor((F.col("_n") - 1) * F.lit(float(p))), F.ceil((F.col("_n") - 1) * F.lit(float(p)))]
    state = base.select(*g, "_n", "_a", "_b", F.posexplode(F.array(*[c.cast("long") for c in positions]))
                        .alias("_j", "_r")).select(
        *g, "_n", "_j", "_r", "_a", "_b", F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_cnt"),
        F.lit(1).alias("_m")).checkpoint()
    in_range = (F.col("_v") >= F.col("_a")) & (F.col("_v") <= F.col("_b"))
    edges_at = F.array(*[F.lit(k / grid) for k in range(grid + 1)])
    while True:
        open_ = (F.col("_a") < F.col("_b")) & (F.col("_cnt") > small)
        big = state.where(open_)
        if big.isEmpty():
            break
        ranges = big.select(*g, "_a", "_b").distinct()
        edges = (v.join(F.broadcast(ranges), on=g).where(in_range).groupBy(*g, "_a", "_b")
                 .agg(F.percentile_approx("_v", edges_at, accuracy).alias("_e")))
        rel = (F.col("_r") - F.col("_below")) / F.col("_cnt")
        k_lo = F.greatest(F.floor(rel * grid) - F.col("_m"), F.lit(0)).cast("int")
        k_hi = F.least(F.ceil(rel * grid) + F.col("_m"), F.lit(grid)).cast("int")
        brackets = big.join(edges, on=[*g, "_a", "_b"]).withColumns({
            "_lo": F.when(k_lo == 0, F.col("_a")).otherwise(F.element_at("_e", k_lo + 1)),
            "_hi": F.when(k_hi == grid, F.col("_b")).otherwise(F.element_at("_e", k_hi + 1))}).drop("_e")
        brackets = brackets.withColumn("_mid", F.col("_a") / 2 + F.col("_b") / 2)
        inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
        low_half = F.col("_v") <= F.col("_mid")
        counts = (v.join(F.broadcast(brackets.select(*g, "_j", "_a", "_b", "_lo", "_hi", "_mid")), on=g)
                  .where(in_range)
                  .groupBy(*g, "_j").agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_lt"),
                                         F.count_if(inside).alias("_in"),
                                         F.min(F.when(inside, F.col("_v"))).alias("_mn"),
                                         F.max(F.when(inside, F.col("_v"))).alias("_mx"),
                                         F.count_if(low_half).alias("_cm"),
                                         F.max(F.when(low_half, F.col("_v"))).alias("_low_max"),
                                         F.min(F.when(~low_half, F.col("_v"))).alias("_high_min")))
        checked = brackets.join(counts, on=[*g, "_j"])
        ok = ((F.col("_below") + F.col("_lt") <= F.col("_r"))
              & (F.col("_r") < F.col("_below") + F.col("_lt") + F.col("_in")))
        narrowed = ok & (F.col("_in") < F.col("_cnt"))
        low = F.col("_r") < F.col("_below") + F.col("_cm")
        moved = checked.select(
            *g, "_n", "_j", "_r",
            F.when(narrowed, F.col("_mn")).when(low, F.col("_a")).otherwise(F.col("_high_min")).alias("_a"),
            F.when(narrowed, F.col("_mx")).when(low, F.col("_low_max")).otherwise(F.col("_b")).alias("_b"),
            F.when(narrowed, F.col("_below") + F.col("_lt")).when(low, F.col("_below"))
            .otherwise(F.col("_below") + F.col("_cm")).alias("_below"),
            F.when(narrowed, F.col("_in")).when(low, F.col("_cm"))
            .otherwise(F.col("_cnt") - F.col("_cm")).alias("_cnt"),
            F.when(ok, F.lit(1)).otherwise(F.least(F.col("_m") * 8, F.lit(grid))).alias("_m"))
        state = state.where(~open_).unionByName(moved).checkpoint()
    ranked = (v.join(F.broadcast(state.where(F.col("_a") < F.col("_b")).select(*g, "_j", "_a", "_b")), on=g)
              .where(in_range)
              .withColumn("_k", F.row_number().over(Window.partitionBy(*g, "_j").orderBy("_v")) - 1))
    picked = (state.where(F.col("_a") < F.col("_b")).join(ranked.select(*g, "_j", "_k", "_v"), on=[*g, "_j"])
              .where(F.col("_k") == F.col("_r") - F.col("_below")).select(*g, "_n", "_j", "_v"))
    single = state.where(F.col("_a") == F.col("_b")).select(*g, "_n", "_j", F.col("_a").alias("_v"))
    order_stats = picked.unionByName(single)
    wide = order_stats.groupBy(*g, "_n").agg(F.map_from_entries(F.collect_list(F.struct("_j", "_v"))).alias("_s"))
    qs = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.col("_s")[2 * i], F.col("_s")[2 * i + 1]
        qs.append(F.when(F.floor(pos) == F.ceil(pos), lo)
                  .otherwise((F.ceil(pos) - pos) * lo + (pos - F.floor(pos)) * hi))
    out = wide.select(*g, F.array(*qs).alias("_q"))
    return out if group else out.drop("_all")


def medians(df: DataFrame, group: Sequence[str], columns: Sequence[str], margin: float = 1e-3) -> DataFrame:
    """Rows with a value, mean and exact median of each column per group, in long form:
    group columns, measure, n, mean, median (of an even number the mean of the middle two).
    Null group values form groups of their own.

    One pass brackets every median between approximate quantiles whose rank error is a
    tenth of ``margin``. Only the distinct values inside a bracket, about 2 x ``margin`` of a
    group's rows, are then counted and ranked.
    """
    g, ends = list(group), F.array(F.lit(0.5 - margin), F.lit(0.5 + margin))
    stats = df.groupBy(*g).agg(*[a for i, c in enumerate(columns) for a in (
        F.count(c).alias(f"_n{i}"), F.avg(c).alias(f"_m{i}"), F.percentile_approx(c, ends, int(10 / margin)).alias(f"_q{i}"))])
    per_column = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(f"_n{i}").alias("n"), F.col(f"_m{i}").alias("mean"),
                                    F.col(f"_q{i}").alias("_q")) for i, c in enumerate(columns)])
    stats = stats.select(*g, per_column.alias("_stats")).checkpoint()
    same = reduce(lambda a, b: a & b, [F.col(f"v.{c}").eqNullSafe(F.col(f"s.{c}")) for c in g])
    joined = df.alias("v").join(stats.alias("s"), same)
    cells = F.array(*[F.struct(F.lit(i).alias("_i"), F.col(f"v.{c}").cast("double").alias("_v"), F.col("s._stats")[i]["_q"].alias("_q"))
                      for i, c in enumerate(columns)])
    cells = joined.select(*[F.col(f"s.{c}") for c in g], F.inline(cells)).where(F.col("_v") <= F.col("_q")[1])
    # Everything below the bracket is one value to count; partial counts shrink it before the shuffle.
    counts = cells.groupBy(*g, "_i", F.when(F.col("_v") >= F.col("_q")[0], F.col("_v")).alias("_v")).agg(F.count(F.lit(1)).alias("_k"))
    upto = counts.withColumn("_upto", F.sum("_k").over(Window.partitionBy(*g, "_i").orderBy(F.col("_v").asc_nulls_first())))
    long = stats.select(*g, F.posexplode("_stats").alias("_i", "_s")).select(*g, "_i", "_s.measure", "_s.n", "_s.mean")
    at = lambda rank: F.min(F.when(F.col("_upto") >= rank, F.col("_v")))
    match = reduce(lambda a, b: a & b, [F.col(f"u.{c}").eqNullSafe(F.col(f"l.{c}")) for c in [*g, "_i"]])
    found = long.alias("l").join(upto.alias("u"), match, "left").groupBy(*[F.col(f"l.{c}") for c in g], "measure", "n", "mean")
    return found.agg(((at(F.floor((F.col("n") + 1) / 2)) + at(F.floor(F.col("n") / 2) + 1)) / 2).alias("median"))


def column_profile(df: DataFrame, columns: Sequence[str], probs: Sequence[float], aggregates: dict[str, Callable],
                   margin: float = 1e-3, small: int = 20_000) -> dict[str, tuple[dict, list[float] | None]]:
    """Aggregates and exact quantiles of every column: {column: (values by name, quantiles)}.

    Quantiles are interpolated linearly between order statistics (position ``(n - 1) p``), and
    None for a column without values. All columns are handled side by side in three passes,
    without a row per value: approximate quantiles bracket each wanted one, a count tells how
    many values lie below the bracket, and only the values inside it, about 2 x ``margin`` of
    the rows, are ranked. Up to ``small`` values are ranked without a bracket.
    """
    x = [F.col(c).cast("double") for c in columns]
    ends = F.array(*(F.lit(min(max(p + side, 0.0), 1.0)) for p in probs for side in (-margin, margin)))
    first = df.agg(*(a for i, c in enumerate(x) for a in (
        F.count(c).alias(f"n{i}"), F.percentile_approx(c, ends, int(10 / margin)).alias(f"q{i}"),
        *(f(c).alias(f"{name}{i}") for name, f in aggregates.items())))).first()

    def bracket(i: int, j: int) -> tuple[int, float, float]:
        low, high = first[f"q{i}"][2 * j:2 * j + 2]
        whole = first[f"n{i}"] <= small
        return i, float("-inf") if whole or probs[j] <= margin else low, float("inf") if whole or probs[j] >= 1 - margin else high

    wanted, brackets = [], {}
    for i in range(len(columns)):
        for j, p in enumerate(probs if first[f"n{i}"] else ()):
            at = (first[f"n{i}"] - 1) * p
            key = brackets.setdefault(bracket(i, j), len(brackets))
            wanted += [(key, i, j, side, int(r)) for side, r in enumerate((math.floor(at), math.ceil(at)))]
    found = {}
    if wanted:
        below = df.agg(*(F.count_if(x[i] < low).alias(f"b{key}") for (i, low, _), key in brackets.items())).first()
        inside = F.array_compact(F.array(*(F.when(x[i].between(low, high), F.struct(F.lit(key).alias("key"), x[i].alias("v"))) for (i, low, high), key in brackets.items())))
        counts = df.select(F.inline(inside)).groupBy("key", "v").agg(F.count(F.lit(1)).alias("k"))
        upto = counts.withColumn("upto", F.sum("k").over(Window.partitionBy("key").orderBy("v")))
        ranks = df.sparkSession.createDataFrame([(k, i, j, side, r - below[f"b{k}"]) for k, i, j, side, r in wanted], "key int, i int, j int, side int, rank long")
        hits = upto.join(F.broadcast(ranks), "key").where((F.col("rank") < F.col("upto")) & (F.col("rank") >= F.col("upto") - F.col("k")))
        found = {(r["i"], r["j"], r["side"]): r["v"] for r in hits.select("i", "j", "side", "v").collect()}

    def quantile(i: int, j: int) -> float:
        at, low, high = (first[f"n{i}"] - 1) * probs[j], found[i, j, 0], found[i, j, 1]
        return low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high

    return {c: ({name: first[f"{name}{i}"] for name in aggregates}, [quantile(i, j) for j in range(len(probs))] if first[f"n{i}"] else None)
            for i, c in enumerate(columns)}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, linearly interpolated quartiles and max per
    column; the quartiles are exact."""
    stats = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    rows = [(c, v["count"], v["mean"], v["std"], v["min"], *(q or (None,) * 3), v["max"])
            for c, (v, q) in column_profile(df, columns, [0.25, 0.5, 0.75], stats).items()]
    return df.sparkSession.createDataFrame(rows, "column_name string, count long, mean double, std double, min double, "
                                                 "q25 double, q50 double, q75 double, max double")


def iqr_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, mean, population deviation, fences ``q1 - k iqr`` and ``q3 + k iqr``,
    and the count of values strictly beyond them, per column that has values."""
    found = {c: (v, q[0], q[1], q[0] - k * (q[1] - q[0]), q[1] + k * (q[1] - q[0]))
             for c, (v, q) in column_profile(df, columns, [0.25, 0.75], {"mean": F.avg, "std": F.stddev_pop}).items() if q}
    beyond = df.agg(F.count(F.lit(1)), *(F.count_if((F.col(c) < low) | (F.col(c) > high)).alias(c) for c, (*_, low, high) in found.items())).first()
    rows = [(c, q1, q3, v["mean"], v["std"], low, high, beyond[c]) for c, (v, q1, q3, low, high) in found.items()]
    return df.sparkSession.createDataFrame(rows, "column_name string, q1 double, q3 double, mean double, std double, "
                                                 "lower_fence double, upper_fence double, outliers long")


def approx_quantiles(df: DataFrame, columns: Sequence[str], percents: Sequence[int],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (values of the column, rank error about n / accuracy)
    and the exact non-null count per column. Bounded memory per column."""
    lv = long_values(df, columns).where(F.col("value").isNotNull())
    ps = F.array(*[F.lit(p / 100.0) for p in percents])
    agg = lv.groupBy("column_name").agg(F.percentile_approx("value", ps, accuracy).alias("_v"),
                                        F.count(F.lit(1)).alias("count"))
    pairs = F.arrays_zip(F.array(*[F.lit(int(p)) for p in percents]).alias("p"), F.col("_v").alias("value"))
    return agg.select("column_name", "count", F.inline(pairs)).select(
        "column_name", F.col("p").cast("int").alias("p"), "value", F.col("count").cast("long").alias("count"))
