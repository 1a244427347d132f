"""Running Python functions over whole texts in Arrow batches, and the word
and hash helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
#: Rows of a batch that a function turns into output at once.
_SLICE = 500


def utf8(column: str = "text"):
    """The text as UTF-8 bytes; null becomes no bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def release_memory() -> None:
    """Gives memory of past batches back to the machine. Workers outlive their tasks, and
    what they hold is missing in the next stage."""
    pa.default_memory_pool().release_unused()


def map_rows(df: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]], schema: str | StructType) -> DataFrame:
    """Each row of ``df`` becomes the rows that a function yields for its values.

    ``start`` runs once in each task and returns that function, so that a task
    builds its tables once.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of = start()
        for batch in batches:
            for first in range(0, batch.num_rows, _SLICE):
                part = batch.slice(first, _SLICE)
                out = [row for values in zip(*(c.to_pylist() for c in part.columns)) for row in rows_of(*values)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(v, f.type) for v, f in zip(zip(*out), types)], schema=types)
        release_memory()

    return df.mapInArrow(run, struct)


def plain_words(text: bytes) -> list[bytes]:
    """Runs without ASCII white space, A-Z in lower case."""
    return text.lower().split()


def paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of joined strings from the identifiers of their two parts."""
    return (left ^ (left >> _SHIFT)) * _FACTOR + right


def mixed(ids: np.ndarray) -> np.ndarray:
    """The identifiers with their bits spread evenly."""
    ids = (ids ^ (ids >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (ids ^ (ids >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_ids(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_ids(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit identifiers of all runs of ``size`` words."""
    n = len(words) - size + 1
    out = words[:n]
    for k in range(1, size):
        out = paired(out, words[k:k + n])
    return mixed(out)
