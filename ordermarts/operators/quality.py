"""Data tests as DataFrames of violations, and their batched verdicts.

A test passes when its violation frame is empty. ``run_checks`` evaluates
many tests over one table with as few passes as possible: all NULL counts
of a table in one aggregate, one grouped count per key or key combination.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns unchanged."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that occur more than once, with counts."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tuples of ``columns`` found in more than one row (NULLs group together)."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1))


def check_relationship(child: DataFrame, child_column: str, parent: DataFrame,
                       parent_column: str) -> DataFrame:
    """Distinct non-NULL child values without a parent key, with their row counts.

    Child values are counted before the join (a partial aggregate), so only
    one row per distinct value meets the parent keys in the anti join.
    """
    counts = (child.filter(F.col(child_column).isNotNull())
              .groupBy(F.col(child_column).alias("orphan_value"))
              .agg(F.count(F.lit(1)).alias("child_rows")))
    keys = parent.select(F.col(parent_column).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return counts.join(keys, counts["orphan_value"] == keys["_parent_key"], "left_anti")


def check_accepted_range(df: DataFrame, table_name: str, column: str,
                         min_value: float | None = None, max_value: float | None = None) -> DataFrame:
    """One row: values outside inclusive bounds (either optional); NULLs never fail."""
    v = F.col(column)
    outside = F.lit(False)
    if min_value is not None:
        outside = outside | (v < F.lit(min_value))
    if max_value is not None:
        outside = outside | (v > F.lit(max_value))
    agg = df.agg(F.count(F.lit(1)).alias("rows_checked"),
                 F.count_if(v.isNotNull() & outside).alias("failures"))
    return agg.select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(min_value).cast("double").alias("min_value"),
        F.lit(max_value).cast("double").alias("max_value"),
        F.col("rows_checked").cast("long").alias("rows_checked"),
        F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def check_freshness(tables: dict[str, DataFrame], as_of: str, warn_after_hours: float = 24,
                    error_after_hours: float = 48, column: str = "loaded_at") -> DataFrame:
    """Age in hours of the newest ``column`` value of each table against limits."""
    frames = []
    for name, df in tables.items():
        newest = df.agg(F.max(column).alias("max_loaded_at"))
        frames.append(newest.select(F.lit(name).alias("table_name"), "max_loaded_at"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    age = ((F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros(F.col("max_loaded_at")))
           .cast("double") / F.lit(3_600_000_000.0))
    return out.select(
        "table_name", "max_loaded_at", age.alias("age_hours")).withColumn(
        "status", F.when(F.col("age_hours") > error_after_hours, "error")
        .when(F.col("age_hours") > warn_after_hours, "warn").otherwise("pass"))


# ---------------------------------------------------------------------------
# Batched verdicts
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    """A declared test: ``kind`` is not_null, unique or unique_combination."""

    table: str
    kind: str
    columns: tuple[str, ...]

    @property
    def column_names(self) -> str:
        return ", ".join(self.columns)


VERDICT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_names", T.StringType()),
    T.StructField("failures", T.LongType()),
])


def _not_null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """All NULL counts of one table in a single aggregate, one row per column."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_nn{i}") for i, c in enumerate(columns)])
    stacked = F.stack(F.lit(len(columns)), *[
        x for i, c in enumerate(columns) for x in (F.lit(c), F.col(f"_nn{i}"))])
    return agg.select(stacked.alias("column_names", "failures")).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"),
        "column_names", F.col("failures").cast("long").alias("failures"))


def _duplicate_groups(df: DataFrame, table: str, check: Check) -> DataFrame:
    cols = [F.col(c) for c in check.columns]
    base = df.select(*cols)
    if check.kind == "unique":
        base = base.filter(cols[0].isNotNull())
    dups = (base.groupBy(*check.columns).agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 1))
    return dups.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(check.kind).alias("check_name"),
        F.lit(check.column_names).alias("column_names"), "failures")


def check_frames(df: DataFrame, table: str, checks: Iterable[Check]) -> list[DataFrame]:
    """One-row-per-check failure counts of ``checks`` on one table."""
    checks = list(checks)
    frames = []
    nn = [c.columns[0] for c in checks if c.kind == "not_null"]
    if nn:
        frames.append(_not_null_counts(df, table, nn))
    for c in checks:
        if c.kind in ("unique", "unique_combination"):
            frames.append(_duplicate_groups(df, table, c))
        elif c.kind != "not_null":
            raise ValueError(f"unknown check kind {c.kind!r}")
    return frames


def union_all(frames: list[DataFrame], spark: SparkSession, schema: T.StructType = VERDICT_SCHEMA) -> DataFrame:
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_status(verdicts: DataFrame) -> DataFrame:
    return verdicts.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check], spark: SparkSession) -> DataFrame:
    """Verdicts of ``checks`` over ``tables``: one row per check, in declared order."""
    order = {(c.table, c.kind, c.column_names): i for i, c in enumerate(checks)}
    frames = []
    for table in dict.fromkeys(c.table for c in checks):
        frames.extend(check_frames(tables[table], table, [c for c in checks if c.table == table]))
    verdicts = with_status(union_all(frames, spark))
    idx = F.create_map(*[x for k, i in order.items() for x in (F.lit("|".join(k)), F.lit(i))])
    key = F.concat_ws("|", "table_name", "check_name", "column_names")
    return verdicts.withColumn("_order", idx[key]).orderBy("_order").drop("_order")
