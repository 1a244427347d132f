"""Removing lines that many documents share.

What is known of lines lies in sorted runs: for each line's hash, how many
documents have it and which of them is the latest. Each batch of documents
adds a run. When a level holds ``FANOUT`` runs, they are merged into one of the
next level, so a lookup reads few runs however many batches came. To clean
documents, their lines are anti-joined with the runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermarts.llm.storage import stored

#: Lines below this length, blanks at the ends aside, always stay.
MIN_CHARS = 20
#: Lines in fewer documents stay.
MIN_DOCS = 3
FANOUT = 2
BATCHES = 4
_BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _hashed(docs: DataFrame) -> DataFrame:
    """One row for each line: its document, place, whether it is long enough to be
    compared, and a 128-bit hash. Shorter lines get values of their own."""
    lines = docs.select("doc_id", F.posexplode(_lines()).alias("place", "line"))
    lines = lines.select("doc_id", "place", F.btrim("line", F.lit(_BLANKS)).alias("line"))
    ascii_only = F.length("line") == F.octet_length("line")
    lowered = F.when(ascii_only, F.lower("line")).otherwise(F.translate("line", _UPPER, _LOWER))
    lines = lines.select("doc_id", "place", (F.length("line") >= MIN_CHARS).alias("compared"), lowered.alias("line"))
    return lines.select("doc_id", "place", "compared",
                        F.when(F.col("compared"), F.xxhash64("line")).otherwise(F.coalesce("doc_id", F.lit(0))).alias("h1"),
                        F.when(F.col("compared"), F.xxhash64(F.lit(1), "line")).otherwise(F.col("place")).alias("h2"))


class LineRuns:
    """Levels of sorted runs of line hashes."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.levels: list[list[DataFrame]] = []

    def add(self, docs: DataFrame) -> None:
        """Adds a batch of documents that no earlier batch had."""
        per_document = _hashed(docs).where("compared").groupBy("h1", "h2", "doc_id").agg(F.max("doc_id").alias("last_doc"))
        self._put(per_document.groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("last_doc").alias("last_doc")), 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("h1", "h2"), f"line-run-{level}"))
        if len(self.levels[level]) == FANOUT:
            runs, self.levels[level] = self.levels[level], []
            self._put(self._merged(runs), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, runs).groupBy("h1", "h2").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def shared_lines(self) -> DataFrame:
        """Hashes of lines in at least ``MIN_DOCS`` documents, with the latest of these."""
        runs = [run for level in self.levels for run in level]
        return (runs[0] if len(runs) == 1 else self._merged(runs)).where(F.col("n_docs") >= MIN_DOCS).drop("n_docs")

    def cleaned(self, docs: DataFrame, counts: bool = True) -> DataFrame:
        """``docs`` without shared lines, except in the latest document that has them.

        With ``counts``, adds ``n_lines`` (before) and ``n_dropped``. A null or empty text is one
        empty line, and so is a text that lost all its lines.
        """
        shared = self.shared_lines()
        lines = _hashed(docs)
        kept = (lines.join(shared, (lines.h1 == shared.h1) & (lines.h2 == shared.h2) & (lines.doc_id < shared.last_doc), "left_anti")
                .groupBy(F.col("doc_id").alias("kept_doc")).agg(F.array_sort(F.collect_set("place")).alias("kept_places")))
        split = docs.withColumn("text", _lines())
        joined = split.join(kept, split.doc_id.eqNullSafe(kept.kept_doc), "left")
        places = F.coalesce(kept.kept_places, F.array().cast("array<int>"))
        text = F.array_join(F.transform(places, lambda place: F.get(split.text, place)), "\n").alias("text")
        added = [F.size(split.text).cast("long").alias("n_lines"), (F.size(split.text) - F.size(places)).cast("long").alias("n_dropped")]
        return joined.select(*(text if c == "text" else split[c] for c in docs.columns), *(added if counts else []))


def _batches(docs: DataFrame) -> list[DataFrame]:
    """The documents in ``BATCHES`` parts by ascending id."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return [docs]
    step = (high - low) // BATCHES + 1
    return [docs.where(F.col("doc_id").between(low + k * step, low + (k + 1) * step - 1)) for k in range(BATCHES)]


def without_shared_lines(docs: DataFrame, counts: bool = True) -> DataFrame:
    """All of ``docs`` brought in batch by batch, then cleaned; see ``LineRuns.cleaned``.

    Each ``doc_id`` is taken as one document: rows that repeat it count once.
    Lines of documents without an id are not compared.
    """
    runs = LineRuns(docs.sparkSession)
    for batch in _batches(docs):
        runs.add(batch)
    return runs.cleaned(docs, counts)


def line_digests(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
