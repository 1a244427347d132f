"""Shuffled shards of records by a two-pass external shuffle.

The first pass scatters records by seeded hashes into buckets that fit in
memory; the second permutes each bucket as a whole and writes it. A record's
shard depends only on its id and the number of shards: each shard draws a hash
for the record, and the highest wins. One shard more therefore takes records
only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ordermarts.llm.storage import new_folder

N_SHARDS = 40
SEED = 20
BUCKET_BYTES = 16_000_000
#: What a record takes beside its text.
RECORD_BYTES = 16


def record_size() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long")


def shard_of(key: str, n_shards: int, seed: int = SEED) -> Column:
    """The shard, from 0, of the record with this key; a null key counts as one value."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(n_shards - 1)),
                        lambda shard: F.struct(F.xxhash64(F.lit(seed), F.col(key), shard), shard.alias("shard")))
    return F.array_max(draws)["shard"]


def write_shards(docs: DataFrame, path: str, n_shards: int = N_SHARDS, seed: int = SEED) -> None:
    """Writes all rows of ``docs``, each as a ``record``, to new folders ``shard=0``, ... under ``path``.

    Records of a shard are in random order, given by ``bucket`` and ``place``: the same
    one for the same rows, seed and number of shuffle partitions, however the rows were
    dealt out before. Equal texts and repeated rows are records like others, and so is a
    null text. Columns may have any name, but no map type.
    """
    total = docs.agg(F.sum(record_size())).first()[0] or 0
    buckets = total // (n_shards * BUCKET_BYTES) + 1
    mark = F.xxhash64(F.lit(seed + 1), "doc_id", "text")
    scattered = docs.select(F.struct(mark.alias("mark"), F.struct(*(docs[c] for c in docs.columns)).alias("record")).alias("marked"),
                            shard_of("doc_id", n_shards, seed).alias("shard"), F.pmod(mark, F.lit(buckets)).alias("bucket"))
    # Each task's shuffle draws from the seed and the task's number, so buckets have a fixed task and order.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filled = (scattered.repartition(tasks, "shard", "bucket").groupBy("shard", "bucket")
              .agg(F.sort_array(F.collect_list("marked")).alias("records")).sortWithinPartitions("shard", "bucket"))
    permuted = filled.select("shard", "bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "marked"))
    (permuted.select("marked.record", "shard", "bucket", "place").sortWithinPartitions("shard", "bucket", "place")
     .write.partitionBy("shard").parquet(path))


def _written(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    return spark.read.schema(StructType([StructField("record", columns), StructField("bucket", LongType()), StructField("place", IntegerType()),
                                         StructField("shard", IntegerType())])).parquet(path)


def _with_slots(rows: DataFrame, written: DataFrame) -> DataFrame:
    """``rows`` with their ``slot``, which counts from 0 in each shard, instead of ``bucket`` and ``place``."""
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
              .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot")))
    return rows.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("first_slot") + F.col("place")).drop(
        "first_slot", "bucket", "place")


def read_shards(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """The rows written to ``path``, which had these ``columns``: each as a ``record``, with its ``shard`` and ``slot``."""
    written = _written(spark, path, columns)
    return _with_slots(written, written)


def shard_report(docs: DataFrame) -> DataFrame:
    """Writes ``docs`` in shards and reports for each record, as read back, its size,
    checksum, shard and slot, and the shard that it would have among one more."""
    path = new_folder(docs.sparkSession, "shards")
    write_shards(docs, path)
    written = _written(docs.sparkSession, path, docs.schema)
    # Texts are measured where they are read, so only short rows are joined.
    measured = written.select("record.*", F.struct("shard", "bucket", "place").alias("at")).select(
        "doc_id", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        shard_of("doc_id", N_SHARDS + 1).cast("int").alias("grown_shard"), "at.*")
    return _with_slots(measured, written).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
