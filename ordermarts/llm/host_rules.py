"""Quality rules for documents and for the hosts that they come from.

Each document is held against fixed rules. Failures are then counted by host.
A host with few documents says little about itself, so its failure rate is
drawn towards that of all hosts by a beta prior fitted to their rates; a host
whose shrunken rate is too high loses all its documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermarts.llm.storage import stored
from ordermarts.llm.texts import map_rows, shingle_ids, utf8, word_ids

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEATED_RUN = 8
#: Hosts above this shrunken share of failed documents are rejected.
MAX_HOST_RATE = 0.5
_SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes], run: int = REPEATED_RUN) -> int:
    """Words inside runs of ``run`` words that the text has at least twice."""
    if len(words) <= run:
        return 0
    runs = shingle_ids(word_ids(words), run)
    distinct, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    if len(distinct) == len(runs):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(counts[which] > 1)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + run, -1)
    return int((np.cumsum(edges) > 0).sum())


def document_measures(docs: DataFrame) -> DataFrame:
    """Per document: counts of words, their characters, symbols, repeated lines and
    repeated words, and whether the document breaks a rule. Null has no words."""
    def start():
        def rows(doc_id, host, text):
            words = text.split()
            lines = [line for line in text.split(b"\n") if line.strip()]
            n, repeated = len(words), repeated_words(words)
            yield (doc_id, host, n, len(b"".join(words).decode("utf-8", "replace")),
                   len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated,
                   n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n)

        return rows

    return map_rows(docs.select("doc_id", F.col("source").cast("string"), utf8()), start,
                    "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean")


def host_rates(measures: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunken by the prior.

    The prior's mean is the rate over all documents. Its weight follows from how
    much more the hosts' rates vary than chance alone would make them; where
    they don't, all hosts get the common rate.
    """
    hosts = measures.groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    mean = hosts.agg(F.sum("n_failed") / F.sum("n_docs")).first()[0] or 0.0
    spread, chance = hosts.agg(F.avg((F.col("n_failed") / F.col("n_docs") - mean) ** 2),
                               F.avg(mean * (1 - mean) / F.col("n_docs"))).first()
    excess = (spread or 0.0) - (chance or 0.0)
    weight = min(max(mean * (1 - mean) / excess - 1, 1.0), 1e6) if excess > 0 else 1e6
    return hosts.withColumn("host_rate", (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight)))


def judged_documents(docs: DataFrame) -> DataFrame:
    """The measures of each document, its host's rate, and ``kept``: the document
    breaks no rule and its host is not rejected. Documents without a host form
    one of their own."""
    measures = stored(document_measures(docs), "document-measures")
    hosts = host_rates(measures).select(F.col("host").alias("rated_host"), "host_rate")
    return (measures.join(hosts, F.col("host").eqNullSafe(F.col("rated_host")), "left").drop("rated_host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= MAX_HOST_RATE)))
