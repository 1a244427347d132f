"""A keyed table that micro-batches upsert into, stored as Parquet.

A batch only adds its changed rows, in a folder of its own number; a read takes
the latest row of each key. Nothing is ever replaced in place, so a stop at any
moment loses no row, and a batch costs what its own rows cost. After a restart the
stopped batch comes again under its number: rows of it that had already landed are
then there twice, and the read takes either.

``compact`` stores the current rows as a snapshot. Later reads start from the newest
complete snapshot and skip the batches it covers, so they don't grow slower with the
table's age. The stream may go on meanwhile and keeps its state.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder; none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


class KeyedTable:
    """A Parquet table at ``path`` with one row per key, fed by one stream."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def batches(self) -> list[int]:
        """Numbers of all batches that have written rows, in order."""
        return sorted(int(name.split("=")[1]) for name in _names(self.spark, f"{self.path}/changes") if name.startswith(f"{BATCH}="))

    def _snapshot(self) -> tuple[int, str | None]:
        """The last batch that the newest complete snapshot covers, and its folder."""
        found = [(int(name.split("=")[1].split("-")[0]), f"{self.path}/snapshots/{name}")
                 for name in _names(self.spark, f"{self.path}/snapshots")]
        return max(((upto, folder) for upto, folder in found if "_SUCCESS" in _names(self.spark, folder)), default=(-1, None))

    def _latest(self, upto: int | None = None) -> DataFrame:
        """The newest row of each key with its batch number, up to the given batch."""
        stored = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        covered, folder = self._snapshot()
        rows = self.spark.createDataFrame([], stored)
        if self.batches():
            rows = self.spark.read.schema(stored).parquet(f"{self.path}/changes").where(F.col(BATCH) > covered)
        if upto is not None:
            rows = rows.where(F.col(BATCH) <= upto)
        if folder:
            rows = rows.unionByName(self.spark.read.schema(stored).parquet(folder))
        values = [name for name in stored.names if name not in self.keys]
        return rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), BATCH).alias("_latest")).select(*self.keys, "_latest.*")

    def read(self) -> DataFrame:
        """The current rows, one per key; null is a key like others."""
        return self._latest().select(*self.schema.names)

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        """Replace or add the rows of ``changed`` (complete rows, one per key)."""
        changed.select(*self.schema.names).write.mode("append").parquet(f"{self.path}/changes/{BATCH}={batch_id}")

    def compact(self) -> None:
        """Stores the current rows without those of the newest batch, which the stream may
        still be writing, as a snapshot. It counts once it is complete."""
        finished = self.batches()[:-1]
        if finished and finished[-1] > self._snapshot()[0]:
            self._latest(finished[-1]).write.parquet(f"{self.path}/snapshots/upto={finished[-1]}-{uuid.uuid4().hex}")
