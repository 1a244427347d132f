"""Token ids in compressed blocks, written in document order and read back.

Ids are cut into blocks of 128. A block stores its smallest id and the
distance of each id from it in as many bits as nine in ten distances need; the
few larger distances follow as exceptions with their positions. An index of
where each block starts lets a reader unpack any range of ids alone.

One row of a file holds a segment: whole documents of together about 65,536
ids. The files are Parquet, written by Spark, so that any store works and a
repeated task leaves no broken file.
"""

from __future__ import annotations

import os
from functools import cache
from itertools import islice
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermarts.llm.texts import map_rows, utf8

BLOCK = 128
#: Of 128 sorted distances, the one that sets the width.
RANK = 115
SEGMENT_IDS = 65_536
END_ID = 1
MAX_WORDS = 500_000


def _widths(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.int64)


def pack(ids: np.ndarray) -> bytes:
    """Compresses unsigned 32-bit ids: count, block index, minima, widths, blocks."""
    n, count = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(1, "<u8").tobytes()
    rows = np.pad(ids.astype(np.uint32), (0, count * BLOCK - n), "edge").reshape(count, BLOCK)
    least = rows.min(axis=1)
    rows = rows - least[:, None]
    widths = _widths(np.partition(rows, RANK, axis=1)[:, RANK])
    large = _widths(rows) > widths[:, None]
    extra = large.sum(axis=1)
    starts = np.concatenate([[0], np.cumsum(widths * (BLOCK // 8) + extra * 5)])
    data = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        at = np.flatnonzero(widths == width)
        bits = np.unpackbits(rows[at].astype(">u4").view(np.uint8).reshape(len(at), BLOCK, 4), axis=2)[:, :, 32 - width:]
        data[starts[at][:, None] + np.arange(width * BLOCK // 8)] = np.packbits(bits.reshape(len(at), -1), axis=1)
    for block in np.flatnonzero(extra):
        where = np.flatnonzero(large[block])
        tail = where.astype(np.uint8).tobytes() + rows[block, where].astype("<u4").tobytes()
        data[starts[block + 1] - len(tail):starts[block + 1]] = np.frombuffer(tail, np.uint8)
    return b"".join((np.array([n], "<u8").tobytes(), starts.astype("<u8").tobytes(), least.astype("<u4").tobytes(),
                     widths.astype(np.uint8).tobytes(), data.tobytes()))


def unpack(packed: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from position ``first`` up to but without ``last``."""
    n = int(np.frombuffer(packed, "<u8", 1)[0])
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    count = -(-n // BLOCK)
    starts = np.frombuffer(packed, "<u8", count + 1, 8).astype(np.int64)
    offset = 8 * (count + 2)
    least = np.frombuffer(packed, "<u4", count, offset)
    widths = np.frombuffer(packed, np.uint8, count, offset + 4 * count).astype(np.int64)
    data = np.frombuffer(packed, np.uint8, offset=offset + 5 * count)
    low, high = first // BLOCK, -(-last // BLOCK)
    rows = np.zeros((high - low, BLOCK), np.uint32)
    for width in np.unique(widths[low:high]):
        at = np.flatnonzero(widths[low:high] == width)
        if width:
            bits = np.unpackbits(data[starts[low + at][:, None] + np.arange(width * BLOCK // 8)], axis=1)
            whole = np.zeros((len(at), BLOCK, 32), np.uint8)
            whole[:, :, 32 - width:] = bits.reshape(len(at), BLOCK, width)
            rows[at] = np.packbits(whole, axis=2).view(">u4")[:, :, 0]
    tails = starts[1:] - starts[:-1] - widths * (BLOCK // 8)
    for block in low + np.flatnonzero(tails[low:high]):
        tail = data[starts[block + 1] - tails[block]:starts[block + 1]].tobytes()
        k = len(tail) // 5
        rows[block - low, np.frombuffer(tail, np.uint8, k)] = np.frombuffer(tail, "<u4", k, k)
    rows += least[low:high, None]
    return rows.reshape(-1)[first - low * BLOCK:last - low * BLOCK]


class WordEncoder:
    """Encodes texts word by word and remembers the words' ids.

    Right for byte-level tokenizers that ignore case, drop white space, never join
    what it parts, and split letters from punctuation. Plain Latin words, with one
    punctuation mark at the end at most, go to the tokenizer's model at once; all
    others pass through its normalizer and splitter.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer = Tokenizer.from_file(path)
        self.encode_batch, self.model = tokenizer.encode_batch_fast, tokenizer.model
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {code: spelled(chr(code))[0][0] for code in range(128, 256)}
        self.spelled_ids = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        marks = self.encode_batch(list(punctuation), add_special_tokens=False)
        self.marks = {mark: self._bytes(e.ids) for mark, e in zip(punctuation, marks)}
        self.known: dict[bytes, bytes] = {}

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def _learn(self, words: set[bytes]) -> None:
        others = []
        for word in words:
            text = word.decode("utf-8", "replace")
            mark = self.marks.get(text[-1:], b"")
            letters = text[:-1] if mark else text
            if letters.isalpha() and (letters.isascii() or max(letters) <= "\xff"):
                # Words at the start or end of a sentence are mostly known without capital and mark.
                letters = letters.lower()
                plain = letters.encode()
                if plain not in self.known:
                    spelled = letters if letters.isascii() else letters.translate(self.spelling)
                    self.known[plain] = b"".join([self.spelled_ids[token.id] for token in self.model.tokenize(spelled)])
                self.known[word] = self.known[plain] + mark
            else:
                others.append((word, text))
        if others:
            found = self.encode_batch([text for _, text in others], add_special_tokens=False)
            self.known.update((word, self._bytes(e.ids)) for (word, _), e in zip(others, found))

    def __call__(self, text: bytes) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.replace(b"\n", b" ").split(b" ")
        if len(self.known) > MAX_WORDS:
            self.known = dict(islice(self.known.items(), MAX_WORDS // 2))
        if new := set(words).difference(self.known):
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and tokenizer file."""
    return WordEncoder(path)


_SEGMENT = "before long, doc_ids array<long>, n_tokens array<long>, n_ids long, packed binary"


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encodes every text, ends it with ``end_id`` and writes all ids to new files
    under ``path``, in ascending order of ``doc_id``.

    A null or empty text has only the end id. Rows with a null ``doc_id`` come first.
    """
    names = _SEGMENT.replace(" long", "").replace(" array<long>", "").replace(" binary", "").split(", ")

    def run(batches):
        encode, end = encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        before, doc_ids, texts, size = 0, [], [], 0

        def row():
            return pa.RecordBatch.from_arrays(
                [pa.array([before]), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([[len(t) // 4 for t in texts]]),
                 pa.array([size // 4]), pa.array([pack(np.frombuffer(b"".join(texts), "<u4"))], pa.binary())], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(encode(text.as_py()) + end)
                size += len(texts[-1])
                if size >= 4 * SEGMENT_IDS:
                    yield row()
                    before, doc_ids, texts, size = before + size // 4, [], [], 0
        if texts:
            yield row()

    (docs.select("doc_id", utf8()).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, _SEGMENT).withColumn("part", F.spark_partition_id()).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it) and its
    ``ids`` as little-endian unsigned 32-bit integers, the end id included."""
    segments = spark.read.parquet(path)
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(by_part), F.lit(0)).alias("part_start"))
    placed = segments.join(parts, "part").select((F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "n_tokens", "packed")

    def start():
        def rows(first, doc_ids, sizes, packed):
            ids, at = unpack(packed).astype("<u4"), 0
            for doc_id, size in zip(doc_ids, sizes):
                yield doc_id, first + at, ids[at:at + size].tobytes()
                at += size

        return rows

    return map_rows(placed, start, "doc_id long, start long, ids binary")


def token_file_digests(tokens: DataFrame) -> DataFrame:
    """Length and checksum of each document's ids."""
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.crc32("ids").alias("ids_crc32"))
