"""Removing byte strings that an earlier place of the corpus already has.

This is suffix sorting by bucket-pointer refinement, carried only as far as
needed. Places start in buckets by the 48 bytes that follow them. Identifiers of
longer strings are refined from those of two shorter ones, at the place and at a
later offset, and each result serves the next step: 2, 4, ... 32, 48 and 100 bytes.

To compare all strings of 100 bytes without moving them all, neighbouring places
are handled as one segment while the least 48-byte identifier inside their
strings is the same. Equal strings have the same least identifier, so they meet
in its bucket. There, whole segments are compared first. Only where segments of
a bucket differ are their places compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermarts.llm.storage import stored
from ordermarts.llm.texts import map_rows, mixed, paired, utf8

LENGTH = 100
_GRAM = 48
#: Places in 100 bytes where so long a string can start.
_WINDOW = LENGTH - _GRAM + 1
#: Places of a text handled at once, and bytes of texts whose repeats a task resolves by itself.
_BLOCK, _GROUP = 250_000, 48_000_000
_PLACES = "bucket long, content long, doc_id long, first long, last long, looped boolean, repeated boolean"


def _identifiers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identifiers of the 48 bytes from each place, the least of them within the 100 bytes
    from each place, and identifiers of these 100 bytes."""
    ids = data.astype(np.uint64) * np.uint64(0xA0761D6478BD642F) + np.uint64(1)
    of = {1: ids}
    for length in (2, 4, 8, 16, 32):
        of[length] = ids = paired(ids[:-length // 2], ids[length // 2:])
    grams = paired(of[32][:-16], of[16][32:])
    whole = paired(paired(grams[:-_GRAM], grams[_GRAM:])[:len(data) - LENGTH + 1], of[4][2 * _GRAM:])
    grams = least = mixed(grams)
    for offset in (1, 2, 4, 8, 16, _WINDOW - 32):
        least = np.minimum(least[:-offset], least[offset:])
    return grams, least, mixed(whole)


def _blocks(doc_ids: Iterable[int], texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Per group of texts: identifiers of all places with 100 bytes, their documents and positions."""
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for doc_id, text in zip(doc_ids, texts):
        for start in range(0, len(text) - LENGTH + 1, _BLOCK):
            parts.append((doc_id, start, text[start:start + _BLOCK + LENGTH - 1]))
            size += len(parts[-1][2])
            if size >= _BLOCK:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    grams, least, whole = _identifiers(np.frombuffer(b"".join(text for _, _, text in parts), np.uint8))
    lengths = np.array([len(text) for _, _, text in parts])
    offsets = np.cumsum(lengths) - lengths
    counts = lengths - LENGTH + 1
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(offsets, counts) + within
    doc, start = (np.repeat(np.array([part[k] for part in parts], np.int64), counts) for k in (0, 1))
    return grams, at, least[at], whole[at], doc, start + within


def _segments(grams: np.ndarray, at: np.ndarray, least: np.ndarray, whole: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Runs of places with one bucket, as columns: bucket, content, document, first and last
    place, and whether the run may repeat itself because its bucket's string recurs in it."""
    starts = np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1)])
    run = np.flatnonzero(starts)
    position = np.arange(len(least)) - np.repeat(run, np.diff(np.append(run, len(least))))
    first = np.flatnonzero(position % _WINDOW == 0)
    last = np.append(first[1:], len(least)) - 1
    content = mixed(paired(whole[first], whole[last]) + (last - first).astype(np.uint64))
    within = np.arange(_WINDOW)
    lowest = grams[at[first][:, None] + within].argmin(axis=1) + at[first]
    highest = _WINDOW - 1 - grams[at[last][:, None] + within[::-1]].argmin(axis=1) + at[last]
    return np.stack([least[first].view(np.int64), content.view(np.int64), doc[first], place[first], place[last], lowest != highest])


def _resolved(found: np.ndarray) -> pa.RecordBatch:
    """Marks all but the first of equal contents, and joins marked neighbours."""
    found = found[:, np.lexsort((found[3], found[2], found[1], found[0]))]
    again = np.concatenate([[False], (found[0, 1:] == found[0, :-1]) & (found[1, 1:] == found[1, :-1])])
    marked = found[:, again]
    marked = marked[:, np.lexsort((marked[3], marked[2]))]
    if marked.shape[1]:
        first = np.flatnonzero(np.concatenate([[True], (marked[2, 1:] != marked[2, :-1]) | (marked[3, 1:] != marked[4, :-1] + 1)]))
        last = np.append(first[1:], marked.shape[1]) - 1
        marked = np.stack([marked[0, first], marked[1, first], marked[2, first], marked[3, first], marked[4, last], marked[5, first]])
    both = np.concatenate([found[:, ~again], marked], axis=1)
    flags = np.arange(both.shape[1]) >= both.shape[1] - marked.shape[1]
    return pa.RecordBatch.from_arrays([*map(pa.array, both[:5]), pa.array(both[5] > 0), pa.array(flags)], [c.split()[0] for c in _PLACES.split(", ")])


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """Columns of rows with together about ``_GROUP`` bytes of text, the second column."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            rows.append([value.as_py() for value in row])
            size += len(rows[-1][1])
            if size >= _GROUP:
                yield [list(column) for column in zip(*rows)]
                rows, size = [], 0
    if rows:
        yield [list(column) for column in zip(*rows)]


def _all_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in _grouped(batches):
        if parts := [_segments(*block) for block in _blocks(doc_ids, texts)]:
            yield _resolved(np.concatenate(parts, axis=1))


def _single_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each place of the given segments as a segment of its own."""
    for doc_ids, texts, segments in _grouped(batches):
        pieces = [(doc_id, s["first"], text[s["first"]:s["last"] + LENGTH])
                  for doc_id, text, some in zip(doc_ids, texts, segments) for s in some]
        parts, size, out = [], 0, []
        for piece in pieces:
            parts.append(piece)
            size += len(piece[2])
            if size >= _BLOCK or piece is pieces[-1]:
                _, _, least, whole, doc, place = _joined(parts)
                out.append(np.stack([least.view(np.int64), whole.view(np.int64), doc, place, place, np.zeros_like(doc)]))
                parts, size = [], 0
        if out:
            yield _resolved(np.concatenate(out, axis=1))


def _judged(found: DataFrame) -> DataFrame:
    """Adds whether an earlier place has the same content to ``repeated``, and as
    ``mixed_bucket`` whether places of the segment may still equal others."""
    bucket = Window.partitionBy("bucket")
    before = F.lag("content").over(bucket.orderBy("content", "repeated", "doc_id", "first"))
    return found.select("doc_id", "first", "last", (F.col("repeated") | F.coalesce(before == F.col("content"), F.lit(False))).alias("repeated"),
                        (F.col("looped") | (F.min("content").over(bucket) != F.max("content").over(bucket))).alias("mixed_bucket"))


def _repeated(places: DataFrame) -> DataFrame:
    """The single places whose content an earlier place has. Only equal contents
    meet, so a very common string is dealt out by what surrounds it."""
    before = F.lag("doc_id").over(Window.partitionBy("bucket", "content").orderBy("repeated", "doc_id", "first"))
    return places.select("doc_id", "first", "last", (F.col("repeated") | before.isNotNull()).alias("repeated")).where("repeated")


def repeated_places(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first`` and ``last``: runs of places at which 100 bytes start that
    also start earlier, in a smaller ``doc_id`` or before in the same text."""
    texts = docs.select("doc_id", utf8()).where("doc_id is not null")
    segments = stored(_judged(texts.mapInArrow(_all_segments, _PLACES)).where("repeated or mixed_bucket"), "segments")
    open_ones = (segments.where("not repeated").groupBy(F.col("doc_id").alias("open_doc"))
                 .agg(F.collect_list(F.struct("first", "last")).alias("segments")))
    places = (texts.join(open_ones, F.col("doc_id") == F.col("open_doc")).select("doc_id", "text", "segments")
              .mapInArrow(_single_places, _PLACES))
    return segments.where("repeated").select("doc_id", "first", "last").unionAll(_repeated(places).select("doc_id", "first", "last"))


def _kept(text: bytes, runs: list[dict]) -> tuple[bytes, int]:
    """The text without the runs' strings, and the number of gaps."""
    kept, end, gaps = [], 0, 0
    for first, last in sorted((run["first"], run["last"] + LENGTH) for run in runs):
        if first > end or not gaps:
            kept.append(text[end:first])
            gaps += 1
        end = max(end, last)
    return b"".join((*kept, text[end:])), gaps


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: its length ``n_bytes``, the remaining bytes as ``kept``, and ``n_spans``,
    the number of places where something was removed.

    A null text is empty. Texts below 100 bytes and texts without an id stay whole.
    Of equal texts, the one with the smallest ``doc_id`` stays.
    """
    runs = repeated_places(docs).groupBy(F.col("doc_id").alias("run_doc")).agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def start():
        def rows(doc_id, text, runs):
            yield doc_id, len(text), *_kept(text, runs or [])

        return rows

    texts = docs.select("doc_id", utf8())
    # The same filter as in the search for places, so that Spark shuffles the texts only once.
    joined = texts.where("doc_id is not null").join(runs, F.col("doc_id") == F.col("run_doc"), "left").select("doc_id", "text", "runs")
    without_id = texts.where("doc_id is null").withColumn("runs", F.lit(None).cast(joined.schema["runs"].dataType))
    return map_rows(joined.unionAll(without_id), start, "doc_id long, n_bytes long, kept binary, n_spans long")


def passage_digests(cleaned: DataFrame) -> DataFrame:
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))
