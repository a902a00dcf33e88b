"""Where derived tables live and how they are written.

Derived tables go to a shared folder: the ``spark.checkpoint.dir`` the cluster
configures. A session without one (a laptop, a test) gets a fresh folder of its own.
Each job writes under ``{workspace}/{table}/{fingerprint of its input folder}`` so that
runs over different inputs never mix, and a finished table is reused on the next run.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridrisk import __version__

_LOCAL_WORKSPACE: dict[str, str] = {}


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def path_key(path: str) -> str:
    """Short digest of a path, for naming what belongs to it."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and derived tables.

    Read from the session: ``spark.gridrisk.workspace`` when set (a folder of its own
    inside the shared storage), else ``spark.checkpoint.dir``. Only a local session without
    the setting gets a new private folder, which is then also set as the checkpoint
    folder.
    """
    workspace = spark.conf.get("spark.gridrisk.workspace", None)
    if workspace:
        return workspace.rstrip("/")
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for derived tables")
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_WORKSPACE:
        _LOCAL_WORKSPACE[app] = tempfile.mkdtemp(prefix="gridrisk-")
        spark.sparkContext.setCheckpointDir(_LOCAL_WORKSPACE[app] + "/rdd")
    return _LOCAL_WORKSPACE[app]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: set the RDD checkpoint folder if unset."""
    base = checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base + "/rdd")
    return base


_FINGERPRINTS: dict[tuple, str] = {}


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short digest of this package's version and of input folders: their paths, file sizes
    and modification times. Tables and models of another version are not reused.

    Computed once per Spark application and input: inputs are taken not to change
    while one application runs.
    """
    key = (spark.sparkContext.applicationId, paths)
    if key not in _FINGERPRINTS:
        _FINGERPRINTS[key] = _fingerprint(spark, *paths)
    return _FINGERPRINTS[key]


def _fingerprint(spark: SparkSession, *paths: str) -> str:
    h = hashlib.sha1(__version__.encode())
    for path in paths:
        h.update(path.encode())
        p, fs = _hadoop_path(spark, path)
        if fs.exists(p):
            it = fs.listFiles(p, True)
            entries = []
            while it.hasNext():
                st = it.next()
                entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
            for e in sorted(entries):
                h.update(e.encode())
    return h.hexdigest()[:16]


def table_location(spark: SparkSession, table: str, data_dir: str, out_dir: str | None = None) -> str:
    """Folder of a derived table: ``out_dir/table`` if given, else in the workspace."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{table}"
    return f"{checkpoint_dir(spark)}/gridrisk/{table}/{fingerprint(spark, data_dir)}"


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Leave the success marker a finished write has (dynamic partition overwrite
    does not write one)."""
    p, fs = _hadoop_path(spark, f"{path}/_SUCCESS")
    fs.create(p, True).close()


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table unless a finished copy exists, then read it back.

    Reading back cuts the lineage: later jobs start from the stored table.
    """
    spark = df.sparkSession
    if not is_complete(spark, path):
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
    return spark.read.parquet(path)


def existing_partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column that already have a folder under ``path``."""
    prefix = f"{column}="
    return sorted(n[len(prefix):] for n in list_dir(spark, path) if n.startswith(prefix))


def write_new_partitions(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write the partitions of ``column`` that are not yet stored; keep existing ones.

    A rerun, after a failure or with more input, writes only the missing partitions.
    Partition folders appear only when the write job commits, and dynamic overwrite
    leaves the other partitions untouched.
    """
    spark = df.sparkSession
    done = existing_partitions(spark, path, column)
    todo = df if not done else df.where(~df[column].cast("string").isin(done))
    (todo.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(column)
     .parquet(path))
    mark_complete(spark, path)
    return spark.read.parquet(path)


def stored_table(spark: SparkSession, table: str, data_dir: str, out_dir: str | None,
                 build: Callable[[], DataFrame], partition_by: str | None = None,
                 incremental: bool = False) -> DataFrame:
    """A derived table: read when a finished copy exists, else built and written.

    ``build`` is only called when the table has to be written, so the plans upstream
    of a stored table are not even constructed. With ``incremental`` the table is
    written partition by partition of ``partition_by`` and a rerun skips partitions
    already written. A table in ``out_dir`` can meet new input there, so its missing
    partitions are looked for on every run; the workspace has a folder for each input.
    """
    path = table_location(spark, table, data_dir, out_dir)
    if is_complete(spark, path) and not (incremental and out_dir):
        return spark.read.parquet(path)
    if incremental:
        return write_new_partitions(build(), path, partition_by)
    return write_once(build(), path, [partition_by] if partition_by else None)
