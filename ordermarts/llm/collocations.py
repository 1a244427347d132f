"""Phrases whose words stand together more often than chance, by FM-indexes over words.

Each task cuts its documents into shards of a few million words and indexes each
shard's word ids, forwards and backwards, sorted by as many words as a phrase may
have. A phrase is an interval of the index. Extending all intervals by the word
before them gives all phrases that are one word longer, with their counts; the
index in both directions also tells which single word, if any, always stands before
or after a phrase. Spark sums these over all shards.

Only frequent phrases are wanted, and all parts of a frequent phrase are frequent. So
three passes list words, then pairs and triples of frequent words, then phrases made of
frequent pairs and triples. What is frequent is passed on as a bit map of fixed size:
where two entries share a bit, a rare phrase is listed too and dropped with the exact
counts.

A phrase with a common word at one end scores low: at most 1000 n / f, where f is the
count of that word. In languages with many frequent words, the last pass therefore lists
only phrases with a rarer word at an end. If the last wanted phrase then scores less than
others might, its score tells which words to add, and the pass is repeated for that language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermarts.llm.storage import stored
from ordermarts.llm.texts import release_memory, utf8

SHARD_WORDS = 2_000_000
#: Bits in a map of frequent words or short phrases: a prime near 2^26, 8 MB.
MAP_BITS = 67_108_859
#: Phrases may first end in this many of a language's rarest frequent words, for each
#: wanted phrase, and in words that occur up to this many times as often as a phrase must.
RARE_WORDS, RARE_TIMES = 12, 8
_BATCH = 200_000
#: Phrases that a task gathers from its shards before it passes them on.
_GATHERED = 1_000_000
_END = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _END)
_PHRASES = "lang string, phrase string, size int, whole boolean, before string, after string, n long"


class WordIndex:
    """FM-index of an array of word ids, sorted by the next ``depth`` words. Id 0 ends a
    phrase; the array starts and ends with it."""

    def __init__(self, words: np.ndarray, depth: int):
        rank, known = words.astype(np.int64), 1
        self.order = np.argsort(rank, kind="stable")
        while known < depth:
            step = min(known, depth - known)
            rank = rank * (rank.max() + 1) + np.concatenate([rank[step:], np.zeros(step, np.int64)])
            self.order = np.argsort(rank, kind="stable")
            new = np.diff(rank[self.order], prepend=-1) != 0
            rank[self.order] = np.cumsum(new) - 1
            known += step
        del rank
        self.order = self.order.astype(np.int32)
        self.first = words[self.order]
        self.before = words[self.order - 1]
        #: Where the entry of the word before each entry stands.
        self.back = np.empty(len(words), np.int32)
        self.back[np.argsort(self.before, kind="stable")] = np.arange(len(words))
        self._changes = np.cumsum(np.diff(self.before, prepend=self.before[:1]) != 0, dtype=np.int32)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of all single words."""
        starts = np.flatnonzero(np.diff(self.first, prepend=0))
        return starts, np.append(starts[1:], len(self.first))

    def extended(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The intervals of the given phrases with each word that stands before them, and
        which phrase each comes from."""
        sizes = high - low
        inside = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        owner = np.full(len(self.first) + 1, -1, np.int32)
        owner[self.back[inside]] = np.repeat(np.arange(len(low)), sizes)
        owner[:np.searchsorted(self.first, 1)] = -1
        edge = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(self.first, prepend=0, append=0) != 0))
        edge = np.append(edge, len(self.first))
        starts, ends = edge[:-1], edge[1:]
        real = owner[starts] >= 0
        return starts[real], ends[real], owner[starts[real]]

    def only_before(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that stands before every occurrence of each phrase, or 0."""
        return np.where(self._changes[low] == self._changes[high - 1], self.before[low], 0)


def phrases(words: np.ndarray, depth: int, keep: Callable[[np.ndarray], np.ndarray] | None = None
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Phrases of 2 to ``depth`` words, by length: the ids of their words, their counts,
    and the only word that ever stands before and after each (0 if there are several).

    ``keep`` says of phrases whether they are wanted; others are not extended either.
    """
    there, back = WordIndex(words, depth), WordIndex(words[::-1], depth)
    low, high = there.words()
    mirrored = low
    for size in range(2, depth + 1):
        longer, end, owner = there.extended(low, high)
        # In the mirrored index, a phrase's interval holds those of its extensions in the
        # order of the added word; ends of phrases come first.
        counts, order = end - longer, np.lexsort((there.first[longer], owner))
        sums = np.cumsum(counts[order]) - counts[order]
        held = np.bincount(owner, counts, len(low)).astype(np.int64)
        starts = np.cumsum(held) - held
        place = np.empty(len(order), np.int64)
        place[order] = mirrored[owner[order]] + (high - low - held)[owner[order]] + sums - starts[owner[order]]
        ids = words[there.order[longer][:, None] + np.arange(size)]
        wanted = keep(ids) if keep else slice(None)
        low, high, mirrored, ids = longer[wanted], end[wanted], place[wanted], ids[wanted]
        if not len(low):
            return
        yield ids, high - low, there.only_before(low, high), back.only_before(mirrored, mirrored + high - low)


def linked(words: np.ndarray, link: np.ndarray) -> np.ndarray:
    """The words that are linked to the word after or before them, with a 0 where a chain ends."""
    kept = np.flatnonzero(link | np.append(False, link[:-1]))
    last = ~link[kept]
    out = np.repeat(words[kept], 1 + last)
    out[np.cumsum(1 + last)[last] - 1] = 0
    return np.append(np.zeros(1, out.dtype), out)


class Shard:
    """Word ids of documents; each language has words of its own."""

    def __init__(self):
        number = count(1).__next__
        self.ids: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(number, {_END: 0}))
        self.parts, self.size = [np.zeros(1, np.int32)], 0

    def add(self, lang: str, text: bytes) -> None:
        words = text.translate(_PLAIN).replace(_END, b" \xff ").split()
        self.parts.append(np.fromiter(map(self.ids[lang].__getitem__, words), np.int32, len(words)))
        self.parts.append(self.parts[0])
        self.size += len(words)

    def close(self) -> None:
        self.words = np.concatenate(self.parts)
        spelled = sorted((i, word, lang) for lang, ids in self.ids.items() for word, i in ids.items() if i)
        self.spelling = pa.array([None, *(word for _, word, _ in spelled)], pa.binary()).cast(pa.string())
        self.langs = pa.array([None, *(lang for _, _, lang in spelled)], pa.string())
        del self.ids, self.parts
        self.hashes = np.array([0, *(crc32(word, crc32(lang.encode() + b" ")) >> 1 for _, word, lang in spelled)], np.int64)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    shard = Shard()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            shard.add(lang, text.as_py())
            if shard.size >= SHARD_WORDS:
                shard.close()
                yield shard
                shard = Shard()
    if shard.size:
        shard.close()
        yield shard


def _sliced(columns: list, names: list[str]) -> Iterator[pa.RecordBatch]:
    yield from pa.table(columns, names).to_batches(_BATCH)


def _keys(hashes: np.ndarray) -> np.ndarray:
    """A key of 40 bits for each row of words' hashes. Phrases that share one only let a rare phrase pass."""
    key = hashes[:, 0]
    for column in hashes.T[1:]:
        key = (key * 0x9E3779B1 + column) & (2 ** 62 - 1)
        key ^= key >> 29
    return key & (2 ** 40 - 1)


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys % MAP_BITS
    return (bits[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) != 0


def _bit_map(frequent: DataFrame) -> np.ndarray:
    """A bit map of the column ``key``. The driver receives at most its 8 MB, with as much for positions."""
    slot = F.pmod("key", F.lit(MAP_BITS))
    rows = frequent.groupBy(F.floor(slot / 64).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {MAP_BITS}) % 64 as int))")).alias("bits")).toArrow()
    out = np.zeros(MAP_BITS // 64 + 1, np.uint64)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return out


def _word_counts(docs: DataFrame) -> DataFrame:
    """Counts of each language's words; a null phrase has the count of all its words."""
    def run(batches):
        for shard in _shards(batches):
            counts = np.bincount(shard.words, minlength=len(shard.langs))[1:]
            yield from _sliced([shard.langs[1:], shard.spelling[1:], pa.array(counts)], ["lang", "phrase", "n"])
            totals = pa.table([shard.langs[1:], pa.array(counts)], ["lang", "n"]).group_by("lang").aggregate([("n", "sum")])
            yield from _sliced([totals["lang"], pa.nulls(len(totals), pa.string()), totals["n_sum"]], ["lang", "phrase", "n"])

    return docs.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _short_counts(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """Counts of the pairs and triples of frequent words, by their keys."""
    def run(batches):
        for shard in _shards(batches):
            known = _has(words, shard.hashes)
            known[0] = False
            good = known[shard.words]
            text = linked(shard.words, good & np.append(good[1:], False))
            index = WordIndex(text, 3)
            low, high = index.words()
            for size in (2, 3):
                low, high, _ = index.extended(low, high)
                for at in range(0, len(low), _BATCH):
                    part = slice(at, at + _BATCH)
                    ids = text[index.order[low[part]][:, None] + np.arange(size)]
                    yield pa.RecordBatch.from_arrays([pa.array(_keys(shard.hashes[ids])), pa.array((high - low)[part])], ["key", "n"])
            # The next shard is read before these names get new values.
            del shard, good, text, index, low, high
            release_memory()

    return docs.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _summed(parts: list[pa.Table]) -> pa.Table:
    """The rows of several shards, with one row for those that only differ in ``n``."""
    rows = pa.concat_tables(parts)
    names = [name for name in rows.column_names if name != "n"]
    return rows.group_by(names).aggregate([("n", "sum")]).select([*names, "n_sum"]).rename_columns([*names, "n"])


def _listed(docs: DataFrame, short: np.ndarray, ends: np.ndarray, depth: int) -> DataFrame:
    """Phrases made of frequent pairs and triples that start or end with a word of ``ends``, as each task
    counts them. ``whole`` ones do both, so that all their first and last parts are listed too."""
    names = ["lang", "phrase", "size", "whole", "before", "after", "n"]

    def run(batches):
        parts = []
        for shard in _shards(batches):
            text, end = shard.words, _has(ends, shard.hashes)
            both = (text[:-1] > 0) & (text[1:] > 0)
            link = np.append(both & _has(short, _keys(shard.hashes[np.stack([text[:-1], text[1:]], axis=1)])), False)
            # The rest of a longer phrase has passed already.
            frequent = lambda ids: _has(short, _keys(shard.hashes[ids[:, :3]]))
            for found in phrases(linked(text, link), depth, frequent):
                wanted = end[found[0][:, 0]] | end[found[0][:, -1]]
                ids, counts, before, after = (column[wanted] for column in found)
                spelled = pc.binary_join_element_wise(*(shard.spelling.take(pa.array(column)) for column in ids.T), " ")
                parts.append(pa.table([
                    shard.langs.take(pa.array(ids[:, 0])), spelled, pa.array(np.full(len(ids), ids.shape[1], np.int32)),
                    pa.array(end[ids[:, 0]] & end[ids[:, -1]]), shard.spelling.take(pa.array(before)),
                    shard.spelling.take(pa.array(after)), pa.array(counts)], names))
            del shard, text, both, link
            if parts:
                parts = [_summed(parts)]
                if len(parts[0]) > _GATHERED:
                    yield from parts.pop().to_batches(_BATCH)
        for rows in parts:
            yield from rows.to_batches(_BATCH)

    return docs.mapInArrow(run, _PHRASES)


def _phrase_counts(docs: DataFrame, short: np.ndarray, ends: np.ndarray, depth: int) -> DataFrame:
    """Counts of the listed phrases, and whether one word always stands beside them."""
    def always(side: str):
        return (F.count(side) == F.count("*")) & (F.min(side) == F.max(side))

    return _listed(docs, short, ends, depth).groupBy("lang", "phrase").agg(
        F.first("size").alias("size"), F.first("whole").alias("whole"), F.sum("n").alias("n"),
        F.coalesce(always("before") | always("after"), F.lit(False)).alias("inside"))


def _word_map(words: DataFrame) -> np.ndarray:
    return _bit_map(words.select(F.shiftright(F.crc32(F.concat_ws(" ", "lang", "phrase")), 1).alias("key")))


def _end_limits(known: DataFrame, min_count: int, top: int) -> DataFrame:
    """The count ``most`` up to which words may first stand at an end, for languages with words above it."""
    so_far = F.sum("words").over(Window.partitionBy("lang").orderBy("n"))
    return (known.groupBy("lang", "n").agg(F.count("*").alias("words")).withColumn("so_far", so_far).groupBy("lang")
            .agg(F.greatest(F.min(F.when(F.col("so_far") >= RARE_WORDS * top, F.col("n"))), F.lit(RARE_TIMES * min_count)).alias("most"),
                 F.max("so_far").alias("words"), F.max("n").alias("n"))
            .where((F.col("words") > RARE_WORDS * top) & (F.col("n") > F.col("most"))).select("lang", "most"))


def _best(texts: DataFrame, words: DataFrame, limits: DataFrame, short: np.ndarray, min_count: int, max_words: int, top: int) -> DataFrame:
    """The best phrases among those whose first and last words occur at most as often as ``limits`` says."""
    known = words.where(F.col("phrase").isNotNull())
    ends = _word_map(known.join(F.broadcast(limits), "lang", "left").where(F.col("most").isNull() | (F.col("n") <= F.col("most"))))
    found = stored(_phrase_counts(texts, short, ends, max_words).where(F.col("n") >= min_count), "phrases")

    counts = known.select("lang", "phrase", "n").unionAll(found.select("lang", "phrase", "n"))
    totals = words.where(F.col("phrase").isNull()).select("lang", F.col("n").alias("total"))
    cuts = (found.where(F.col("whole") & (~F.col("inside") | (F.col("size") == max_words))).join(totals, "lang")
            .withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left_part", F.expr("substring_index(phrase, ' ', k)"))
            .withColumn("right_part", F.expr("substring_index(phrase, ' ', k - size)")))
    for part, name in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    score = F.expr("cast(n as decimal(19)) * cast(total as decimal(19)) * 1000 div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    scored = cuts.groupBy("lang", "phrase").agg(
        F.first("n").alias("a"), F.first("total").alias("n"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least"))
    place = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "least.l", "least.r", "n", "least.score")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each ``lang``.

    Words are in lower case (A-Z) and lie between blanks; a phrase doesn't reach over
    ``.,;:!?`` or a line end. A phrase with count ``a`` is cut in two parts, which occur
    ``l`` and ``r`` times, so that its score 1000 a n / (l r), rounded down, is least; n
    counts all words of the language. Phrases with ``a`` under ``min_count`` and those
    that only occur within a longer phrase of at most ``max_words`` are left out.

    A null ``lang`` counts as ``und`` and a null text as empty. Equal scores go by ``a``,
    then by phrase; repeated rows count as often as they occur. Without frequent
    phrases, as in an empty table, there are no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), utf8())
    words = stored(_word_counts(texts).where(F.col("phrase").isNull() | (F.col("n") >= min_count)), "words")
    known = words.where(F.col("phrase").isNotNull())
    short = _bit_map(_short_counts(texts, _word_map(known)).where(F.col("n") >= min_count))
    limits = stored(_end_limits(known, min_count, top), "limits")
    best = stored(_best(texts, words, limits, short, min_count, max_words, top), "best")

    # Phrases that were not listed score less than 1000 n / most.
    last = best.where(F.col("rank") == top).select("lang", F.expr("cast(try_divide(1000BD * n, score) as long)").alias("enough"))
    more = stored(limits.join(last, "lang", "left").where(F.col("enough").isNull() | (F.col("enough") > F.col("most")))
                  .select("lang", F.col("enough").alias("most")), "more")
    if more.isEmpty():
        return best
    again = _best(texts.join(F.broadcast(more), "lang", "left_semi"), words, more, short, min_count, max_words, top)
    return best.join(F.broadcast(more), "lang", "left_anti").unionAll(again)
