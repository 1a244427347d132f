"""Streaming per-order totals from order lines as they land.

The stream groups lines by order in Spark's state store (checkpointed, so a
restart resumes from the last committed batch) and emits, per micro-batch,
the complete current totals of every order that changed. Those rows are
upserted into a table keyed by order. No watermark is set: a line counts
however late it lands, so an order's state is kept for the life of the
stream (one small row per order; use the RocksDB state store provider at
scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ordermarts.functions import measures as m
from ordermarts.sources.reader import SOURCE_SCHEMAS
from ordermarts.streaming.upsert import KeyedTable

ORDER_TOTALS_SCHEMA = T.StructType([
    T.StructField("order_key", T.LongType()),
    T.StructField("line_item_count", T.LongType()),
    T.StructField("total_quantity", T.DoubleType()),
    T.StructField("total_gross_revenue", T.DoubleType()),
    T.StructField("total_net_revenue", T.DoubleType()),
    T.StructField("returned_lines", T.LongType()),
    T.StructField("last_loaded_at", T.TimestampType()),
])


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order key: line count, quantity, gross and net totals, returns, latest load time."""
    return lines.groupBy(F.col("l_orderkey").alias("order_key")).agg(
        F.count(F.lit(1)).alias("line_item_count"),
        F.sum("l_quantity").cast("double").alias("total_quantity"),
        F.sum("l_extendedprice").cast("double").alias("total_gross_revenue"),
        F.sum(m.net_revenue("l_extendedprice", "l_discount")).cast("double").alias("total_net_revenue"),
        m.count_if(F.col("l_returnflag") == "R").alias("returned_lines"),
        F.max("loaded_at").alias("last_loaded_at"))


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Order-line files as they land in ``landing_dir``, oldest first."""
    return (spark.readStream.schema(SOURCE_SCHEMAS["order_lines"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir))


def start_order_rollup_upsert(spark: SparkSession, landing_dir: str, target_dir: str,
                              checkpoint_dir: str, files_per_batch: int = 1) -> StreamingQuery:
    """Start the stream; it processes what has landed and then stops."""
    table = KeyedTable(spark, target_dir, ["order_key"], ORDER_TOTALS_SCHEMA)
    totals = order_totals(read_landing(spark, landing_dir, files_per_batch))
    return (totals.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: table.upsert(batch, batch_id))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def order_rollup_table(spark: SparkSession, target_dir: str) -> DataFrame:
    return KeyedTable(spark, target_dir, ["order_key"], ORDER_TOTALS_SCHEMA).read()
