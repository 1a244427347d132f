"""The full change history of order lines (slowly changing, type 2), extended load by load.

The history keeps one row per line with all its versions: their values, from when to
when they held, and when later loads repeated them. A load merges its rows into the
lines it touches and writes only those that changed. Since repeats are remembered, a
late load can still split an old version in two or close it earlier: the history is the
same however rows are split into loads and in whatever order these come, and loading
rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermarts.sources.staging import lines_with_load_time
from ordermarts.streaming.upsert import KeyedTable

KEYS = ["order_key", "line_number"]
#: The values whose change starts a new version, in the order in which equal load times are decided.
TRACKED = ["part_key", "supplier_key", "quantity", "extended_price", "discount", "tax", "ship_date"]

_VALUES = ("part_key: bigint, supplier_key: bigint, quantity: decimal(12,2), extended_price: decimal(12,2), "
           "discount: decimal(12,2), tax: decimal(12,2), ship_date: date")
_VERSION = f"struct<valid_from: timestamp, valid_to: timestamp, line: struct<{_VALUES}>, repeated_at: array<timestamp>>"


def _seen(loads: str) -> str:
    """SQL for all sightings of a line, from its stored versions."""
    return (f"flatten(transform({loads}, v -> transform(concat(array(v.valid_from), v.repeated_at), "
            "t -> named_struct('at', t, 'line', v.line))))")


def with_versions(lines: DataFrame) -> DataFrame:
    """``versions`` from the array ``seen`` of a line's sightings (``at``, ``line``), in any order."""
    # Of sightings at the same time, the greatest values count; they are sorted last.
    one_each = "filter(seen, (s, i) -> i = size(seen) - 1 or not get(seen, i + 1).at <=> s.at)"
    changes = "filter(sequence(0, size(seen) - 1), i -> i = 0 or not get(seen, i).line <=> get(seen, i - 1).line)"
    version = ("named_struct('valid_from', get(seen, s).at, 'valid_to', get(seen, get(starts, k + 1)).at, 'line', get(seen, s).line, "
               "'repeated_at', transform(slice(seen, s + 2, coalesce(get(starts, k + 1), size(seen)) - s - 1), o -> o.at))")
    return (lines.withColumn("seen", F.array_sort("seen")).withColumn("seen", F.expr(one_each)).withColumn("starts", F.expr(changes))
            .withColumn("versions", F.expr(f"transform(starts, (s, k) -> {version})").cast(f"array<{_VERSION}>")).drop("seen", "starts"))


class OrderLineHistory:
    """The change history stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = spark.createDataFrame([], f"order_key bigint, line_number int, versions array<{_VERSION}>").schema
        self.table = KeyedTable(spark, path, KEYS, schema)

    def load(self, order_lines: DataFrame) -> None:
        """Merges source rows into the history. A load that was stopped can simply be repeated."""
        rows = lines_with_load_time(order_lines).groupBy(*KEYS, "loaded_at").agg(F.max(F.struct(*TRACKED)).alias("line"))
        new = rows.groupBy(*KEYS).agg(F.collect_list(F.struct(F.col("loaded_at").alias("at"), "line")).alias("new"))
        old = self.table.read().select(*(F.col(k).alias(f"old_{k}") for k in KEYS), F.col("versions").alias("before"))
        same = F.col("order_key").eqNullSafe(F.col("old_order_key")) & F.col("line_number").eqNullSafe(F.col("old_line_number"))
        merged = with_versions(new.join(old, same, "left").withColumn(
            "seen", F.concat("new", F.coalesce(F.expr(_seen("before")), F.array().cast(new.schema["new"].dataType)))))
        changed = merged.where(~F.col("versions").eqNullSafe(F.col("before")))
        self.table.upsert(changed, max(self.table.batches(), default=-1) + 1)

    def compact(self) -> None:
        """Lets later loads and reads start from a snapshot."""
        self.table.compact()

    def read(self) -> DataFrame:
        """One row per version, numbered from 1 per line; the last one is current."""
        versions = self.table.read().select(*KEYS, F.posexplode("versions").alias("place", "v"))
        return versions.select(*KEYS, (F.col("place") + 1).alias("version"), "v.line.*", "v.valid_from", "v.valid_to",
                               F.col("v.valid_to").isNull().alias("is_current"))
