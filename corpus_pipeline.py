"""From raw documents to token ids: the stages of a training corpus.

Each stage takes a session, the documents that the stage before kept and the
folder of source tables, and returns a DataFrame. ``run`` writes the result of
each stage and reads it again for the next one, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermarts.llm import byte_bpe
from ordermarts.llm.decontaminate import without_passages
from ordermarts.llm.jobs import table, tokenizer
from ordermarts.llm.line_dedup import without_shared_lines
from ordermarts.llm.near_duplicates import without_near_duplicates
from ordermarts.llm.storage import stored
from ordermarts.llm.toxicity import without_toxic


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` following the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return without_toxic(docs, table(spark, folder, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many of them share."""
    return _as_before(without_shared_lines(docs, counts=False), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of test items; those made up of them are dropped."""
    return _as_before(without_passages(docs, table(spark, folder, "benchmark")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    return byte_bpe.round_trip(docs, tokenizer("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
