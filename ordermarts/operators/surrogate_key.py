"""Gap-free surrogate keys 1..N in key order, without a single-task window.

``row_number() over (order by k)`` is correct but Spark runs it on one task
behind a single-partition exchange. Here rows are range-partitioned on the
sort keys (Spark samples the keys to choose balanced bounds, so a skewed
leading key is split by the later keys), sorted inside each range, and
numbered locally; a small table of per-range row counts, one row per range,
turns local numbers into global ones through a running total.

Both uses of the ranged data come from one shuffle: Spark reuses the exchange,
and where a session turns that off, the ranged rows are checkpointed first,
since a second shuffle would draw other bounds. Every column joins the sort as a final tie-breaker, so a
recomputed partition after an executor loss gets exactly the same numbers.

Rows identical in every column cannot be split by range bounds. With
``spread_copies`` such copies are first collapsed into one row with a count
(a map-side combined aggregate), re-expanded in chunks spread over all tasks,
and given a copy index that breaks the tie, so even a group of copies holding
a large share of the rows is numbered by many tasks.

Rows read from stored tables can do without these two shuffles of whole rows:
``with_row_id`` tells copies apart while they are read, and the id breaks the tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RANGE = "_key_range"
_COPY = "_key_copy"
ROW_ID = "_row_id"
COPY_CHUNK = 100_000
_LOCAL = "_key_local"
_OFFSET = "_key_offset"

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the row's position inside the partition in the lower 33 bits.
_POSITION_BITS = 33


def _holds_map(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.ArrayType):
        return _holds_map(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return any(_holds_map(f.dataType) for f in data_type.fields)
    return isinstance(data_type, T.MapType)


def _tie_breakers(df: DataFrame, keys: set[str]) -> list[Column]:
    """Sort orders over all columns but ``keys``. Maps have no order of their own and go by
    their JSON text. No column may be missing: Spark would prune it where rows are only
    counted, and shuffle these rows a second time, into other ranges."""
    return [(F.to_json(F.struct(F.col(f.name))) if _holds_map(f.dataType) else F.col(f.name)).asc_nulls_first()
            for f in df.schema.fields if f.name not in keys]


def with_row_id(stored_rows: DataFrame) -> DataFrame:
    """Adds ``_row_id``, which no two rows share.

    Only for rows as they are read, before any shuffle: a repeated task then gives
    the same ids again.
    """
    return stored_rows.withColumn(ROW_ID, F.monotonically_increasing_id())


def spread_copies(df: DataFrame, tasks: int, chunk: int = COPY_CHUNK) -> DataFrame:
    """The rows of ``df`` with a ``_key_copy`` index 0..c-1 over each group of
    c identical rows; the re-expansion is split into chunks of at most
    ``chunk`` rows, spread round-robin over ``tasks`` tasks."""
    collapsed = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    step = F.lit(chunk).cast("long")
    starts = collapsed.withColumn(
        "_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, step)))
    ends = F.least(F.col("_start") + step, F.col("_copies")) - 1
    return (starts.repartition(tasks)
            .withColumn(_COPY, F.explode(F.sequence(F.col("_start"), ends)))
            .drop("_copies", "_start"))


def with_surrogate_key(df: DataFrame, order_by: Sequence[str | Column], name: str,
                       num_ranges: int | None = None, first: bool = True,
                       keyed: bool = True, copies: bool = False) -> DataFrame:
    """Add ``name`` (bigint) numbering the rows 1..N by ``order_by`` ascending.

    Names sort ascending with NULLs first; a Column may carry its own order,
    such as ``F.col("x").desc_nulls_last()``. Rows equal on ``order_by``
    take consecutive numbers. ``num_ranges`` is the number of ranges (tasks)
    of the numbering sort; by default the session's shuffle partitions.
    With ``first`` the key becomes the leading column. With ``keyed=False``
    the key is a typed NULL and no numbering sort runs, for callers that
    only count or sum the rows. With ``copies`` groups of identical rows are
    spread over tasks first (see ``spread_copies``), at the price of two more
    shuffles; rows with an id of their own (see ``with_row_id``) need none, as the
    id decides last and is then dropped.
    """
    with_id, df = df, df.drop(ROW_ID)
    if not keyed:
        numbered = df.withColumn(name, F.lit(None).cast("long"))
        return numbered.select(name, *df.columns) if first else numbered
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    has_id = ROW_ID in with_id.columns
    source = spread_copies(df, n) if copies and not has_id else with_id
    # Names sort ascending with NULLs first; Columns may carry their own order.
    keys = [F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in order_by]
    key_names = {k for k in order_by if isinstance(k, str)}
    sort_cols = keys + _tie_breakers(source, key_names | {ROW_ID}) + ([F.col(ROW_ID)] if has_id else [])

    # The range id is taken before the in-range sort, which never moves rows
    # between partitions, so counting rows per range needs no sort.
    in_ranges = source.repartitionByRange(n, *sort_cols).withColumn(_RANGE, F.spark_partition_id())
    if spark.conf.get("spark.sql.exchange.reuse").lower() != "true":
        in_ranges = in_ranges.checkpoint()
    ranged = (in_ranges.sortWithinPartitions(*sort_cols)
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.col(_RANGE).cast("long"), _POSITION_BITS)))

    # One row per range: bounded by num_ranges, so safe to broadcast.
    counts = in_ranges.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        _RANGE,
        (F.sum("_rows").over(Window.orderBy(_RANGE)) - F.col("_rows")).alias(_OFFSET))

    numbered = (ranged.join(F.broadcast(offsets), _RANGE, "inner")
                .withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + F.lit(1)).cast("long"))
                .drop(_RANGE, _LOCAL, _OFFSET, _COPY, ROW_ID))
    if first:
        return numbered.select(name, *[c for c in df.columns])
    return numbered
