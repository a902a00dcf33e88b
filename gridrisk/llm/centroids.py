"""Exact k-means on integer vectors, with zone maps along a Hilbert curve.

Vectors are sorted along a Hilbert curve and packed into blocks that know the least and greatest
value of each component. The distances from a centroid to the nearest and to the farthest point
of such a box bound its distance to every vector inside. Centroids whose nearest point is
farther than another's farthest one can't win, so a block is compared with the rest only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.common import return_memory, ship_package, stored

#: Vectors in a block, components and bits of each that place a vector on the curve.
BLOCK = 256
CURVE_AXES, CURVE_BITS = 12, 5
#: Components beyond this are held at it, so that squared distances stay exact in 64 bits.
LARGEST = 1 << 26

BLOCKS = "ids binary, vectors binary, low binary, high binary"


def whole_vectors(table: DataFrame, column: str, size: int, scale: float) -> DataFrame:
    """Vectors of exactly ``size`` finite components as whole numbers floor(scale * x): vec_id,
    vector. Others are left out, and so are further columns."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))
    return table.where((F.size(column) == size) & F.forall(column, finite)).select("vec_id", F.transform(column, whole).alias("vector"))


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of grid cells (rows of numbers below 2 ** bits). All bits of
    a row must fit into 62."""
    x = cells.astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):  # undo the turns of each level, coarsest first
        low = (1 << b) - 1
        for axis in x:
            upper = (axis >> b) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    for i in range(1, len(x)):  # Gray code across the axes
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | (axis >> b) & 1
    return index


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def blocks(vectors: DataFrame) -> DataFrame:
    """Pack whole-number vectors into blocks along the curve: ids, vectors, low and high, each the
    bytes of 64-bit integers. The range that the grid covers is where 98 % of values lie, by
    approximate percentiles; values outside count as its edge.

    Equal vectors are spread by their ids, so that copies never gather in one task.
    """
    vectors = ship_package(vectors)
    size = vectors.select(F.size("vector")).first()
    axes = min(CURVE_AXES, size[0]) if size else 0
    ends = vectors.select(*(F.percentile_approx(F.get("vector", F.lit(i)), [0.01, 0.99], 1000).alias(f"c{i}") for i in range(axes))).first()
    low, high = np.array([e or (0, 0) for e in ends], np.int64).reshape(axes, 2).T
    cells = 1 << CURVE_BITS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vector"))[:, :axes]
                at = hilbert_index(np.clip((x - low) * cells // (high - low + 1), 0, cells - 1), CURVE_BITS)
                yield pa.record_batch([*batch.columns, pa.array(at)], names=["vec_id", "vector", "at"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                x = _matrix(part.column("vector"))
                ids = part.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.record_batch([pa.array([a.tobytes()], pa.binary()) for a in (ids, x, x.min(0), x.max(0))], names=["ids", "vectors", "low", "high"])
        return_memory()

    placed = vectors.mapInArrow(place, "vec_id long, vector array<bigint>, at long")
    ordered = placed.repartitionByRange("at", F.xxhash64("vec_id")).sortWithinPartitions("at", "vec_id")
    return ordered.drop("at").mapInArrow(pack, BLOCKS)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector inside the box, ascending."""
    nearest = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    farthest = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((nearest * nearest).sum(1) <= (farthest * farthest).sum(1).min())


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the smaller number among equals, and the squared distance."""
    away = np.stack([((d := vectors - centroids[k]) * d).sum(1) for k in among])
    best = away.argmin(0)
    return among[best], away[best, np.arange(len(vectors))]


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    read = lambda value: np.frombuffer(value, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            vectors = read(row["vectors"]).reshape(-1, centroids.shape[1])
            among = candidates(read(row["low"]), read(row["high"]), centroids)
            yield read(row["ids"]), vectors, *nearest_centroids(vectors, centroids, among)


def assign(packed: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Every vector's cluster and squared distance: vec_id, cluster, distance."""
    fixed = np.array(centroids, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, fixed):
            yield pa.record_batch([pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return packed.mapInArrow(run, "vec_id long, cluster int, distance long")


def moved(packed: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Centroids after one round: the floor of the mean of each one's vectors; one without
    vectors stays. A task sends one sum for each centroid, however many vectors it read."""
    fixed = np.array(centroids, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(fixed), np.zeros(len(fixed), np.int64)
        for _, vectors, cluster, _ in _assigned(batches, fixed):
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=len(fixed))
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    parts = packed.mapInArrow(run, "cluster long, n long, sums array<bigint>")
    total = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(fixed.shape[1]))).alias("sums"))
    new = list(centroids)
    for row in total.collect():
        new[row["cluster"]] = [s // row["n"] for s in row["sums"]]
    return new


def cluster(vectors: DataFrame, seeds: list[list[int]], rounds: int) -> tuple[DataFrame, list[list[int]]]:
    """Lloyd's rounds from the given centroids, then a last assignment.

    ``vectors`` has whole-number vectors of one size (vec_id, vector), as :func:`whole_vectors`
    gives them. Returns every row's cluster (vec_id, cluster, distance) and the final centroids.
    Repeated rows each get their result. Without vectors or seeds the result is empty.
    """
    if not seeds:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), []
    packed = stored(blocks(vectors), "vector-blocks")
    for _ in range(rounds):
        seeds = moved(packed, seeds)
    return stored(assign(packed, seeds), "clusters"), seeds


def hashed_seeds(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The ``count`` vectors with the least sha256 of '<seed>:<vec_id>', in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [list(r["vector"]) for r in vectors.orderBy(drawn, "vector").limit(count).select("vector").collect()]


def inertia(clusters: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add to assigned vectors the summed distance of their cluster and of all, and the sha256 of
    their centroid's components, joined by commas. The table of clusters has one row for each
    centroid."""
    spark = clusters.sparkSession
    sums = {r["cluster"]: r["sum"] for r in clusters.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    rows = [(k, sums.get(k, 0), sum(sums.values()), ",".join(map(str, c))) for k, c in enumerate(centroids)]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return clusters.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
