"""Tables that are kept by year and replaced year by year, all at once or not at all.

Each year of a table is a folder of files that never change. A new version is a small list of
the folders that count; it appears with one rename after all files are written. A run that
stops before that leaves the last version as it was, and jobs that read it go on undisturbed.
Folders of earlier versions stay; whoever keeps the tables decides when they go.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridrisk.sources.store import _hadoop_path, list_dir


def years_of(rows: DataFrame, date: str = "date") -> list[int]:
    """The years in which a table has rows."""
    return sorted(r[0] for r in rows.select(F.year(date)).distinct().collect() if r[0] is not None)


class YearTables:
    """The latest version of the tables in a folder, and what the next one will hold."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        known = sorted(n for n in list_dir(spark, f"{self.folder}/versions") if n.endswith(".json"))
        self.number = int(known[-1].removesuffix(".json")) if known else 0
        self.years: dict[str, dict[str, str]] = {}
        if known:
            self.years = json.loads(spark.read.text(f"{self.folder}/versions/{known[-1]}", wholetext=True).first()[0])
        self.changed = False

    def read(self, table: str, schema: StructType | str, years: list[int] | None = None) -> DataFrame:
        """A table, or some years of it; without rows if nothing is stored."""
        kept = [f"{self.folder}/{path}" for year, path in self.years.get(table, {}).items() if years is None or int(year) in years]
        return self.spark.read.schema(schema).parquet(*kept) if kept else self.spark.createDataFrame([], schema)

    def put(self, table: str, rows: DataFrame, outdated: DataFrame, key: list[str]) -> list[int]:
        """Replace the rows whose key is in ``outdated`` by ``rows``. Only the years of these two
        are written. Returns them."""
        years = sorted({*years_of(rows), *years_of(outdated)})
        if years:
            old = self.read(table, rows.schema, years).join(outdated.select(*key), key, "left_anti").select(*rows.columns)
            path = f"{table}/{uuid.uuid4().hex}"
            whole = old.unionByName(rows).withColumn("year", F.year("date"))
            whole.hint("rebalance", "year").write.partitionBy("year").parquet(f"{self.folder}/{path}")
            written = {n.removeprefix("year=") for n in list_dir(self.spark, f"{self.folder}/{path}") if n.startswith("year=")}
            kept = {y: p for y, p in self.years.get(table, {}).items() if int(y) not in years}
            self.years = {**self.years, table: {**kept, **{y: f"{path}/year={y}" for y in written}}}
            self.changed = True
        return years

    def switch(self) -> None:
        """Make what was put the latest version; without changes there is no new one."""
        if not self.changed:
            return
        final, fs = _hadoop_path(self.spark, f"{self.folder}/versions/{self.number + 1:08d}.json")
        draft, _ = _hadoop_path(self.spark, f"{self.folder}/versions/draft-{uuid.uuid4().hex}")
        out = fs.create(draft, True)
        out.write(bytearray(json.dumps(self.years, indent=1).encode()))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another run has changed the tables in {self.folder}; run this one again")
        self.number, self.changed = self.number + 1, False
