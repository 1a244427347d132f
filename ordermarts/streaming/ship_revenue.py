"""Streaming daily shipped revenue, revised as late lines land.

Event time is the ship date; a line is late when it lands more than seven
days after the end of its ship date. Late lines are counted in every total,
never dropped, so no watermark is set; the state holds one row per ship
date, which the calendar bounds (a few thousand days), not the data volume.
Each micro-batch upserts the revised days into a table keyed by ship date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermarts.functions import measures as m
from ordermarts.streaming.order_rollup import read_landing
from ordermarts.streaming.upsert import KeyedTable

LATE_AFTER_DAYS = 7

DAILY_SCHEMA = T.StructType([
    T.StructField("ship_date", T.DateType()),
    T.StructField("line_count", T.LongType()),
    T.StructField("gross_revenue", T.DoubleType()),
    T.StructField("net_revenue", T.DoubleType()),
    T.StructField("late_line_count", T.LongType()),
])


MICROS_PER_DAY = 86_400_000_000


def is_late(ship_date: str = "l_shipdate", loaded_at: str = "loaded_at",
            late_after_days: int = LATE_AFTER_DAYS):
    """Landed after the end of the ship date plus the allowed days, in UTC.

    Compared as microseconds since the epoch, so the session time zone does
    not move the deadline.
    """
    deadline = (F.unix_date(F.col(ship_date)).cast("long") + F.lit(late_after_days + 1)) * F.lit(MICROS_PER_DAY)
    return F.unix_micros(F.col(loaded_at)) > deadline


def daily_ship_revenue(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    return lines.groupBy(F.col("l_shipdate").alias("ship_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("l_extendedprice").cast("double").alias("gross_revenue"),
        F.sum(m.net_revenue("l_extendedprice", "l_discount")).cast("double").alias("net_revenue"),
        m.count_if(is_late(late_after_days=late_after_days)).alias("late_line_count"))


def start_daily_ship_revenue(spark: SparkSession, landing_dir: str, target_dir: str,
                             checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream; it processes what has landed and then stops."""
    table = KeyedTable(spark, target_dir, ["ship_date"], DAILY_SCHEMA)
    daily = daily_ship_revenue(read_landing(spark, landing_dir, files_per_batch))
    return (daily.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def daily_ship_revenue_table(spark: SparkSession, target_dir: str) -> DataFrame:
    return KeyedTable(spark, target_dir, ["ship_date"], DAILY_SCHEMA).read()
