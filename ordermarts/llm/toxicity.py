"""Toxic documents by a string-kernel classifier of words.

Two words are alike if they share many three-letter subsequences; letters may be
skipped between the three, at a discount, so that dotted, spaced and padded
insults still resemble the plain ones. A support vector machine on Nyström
features (similarities to landmark words) learns which words are toxic, and a
document is as toxic as its worst word.

Labels say which documents are toxic, not which words. Training therefore picks
one culprit in each toxic document, fits the machine against words of clean
documents, and picks again with the new machine.

The machine is linear in subsequences, so after training its landmarks fold
into one table with a weight for each three letters.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermarts.llm.texts import release_memory, utf8

#: Labelled documents of each class that training uses at most.
MAX_TRAINING_DOCS = 1500
LANDMARKS = 300
THRESHOLD = 0.7
_CODES = 40
#: Steps from the first letter to the second and from there to the third.
_STEPS = ((1, 1), (1, 2), (2, 1), (1, 3), (3, 1), (2, 2))
_DISCOUNT = 0.6
_ROUNDS = 6
PENALTY = 1e-4
HARMLESS_COST = 10
_SLOPE = 6.0
MIN_MARGIN = 0.5
#: A word in more toxic documents than chance explains, in standard deviations.
MIN_EXCESS = 2.5
_CHUNK = 250_000


def _code(byte: int) -> int:
    """0 for white space; letters, digits and parts of other characters from 1."""
    if chr(byte).isspace() and byte < 128:
        return 0
    if byte >= 192:
        return 27
    if byte >= 128:
        return 28 + (byte | 32) % 11
    return ord(chr(byte).lower()) - 96 if chr(byte).isalpha() else 39


_TABLE = bytes(map(_code, range(256)))
_SKIPPED = bytes(b for b in range(33, 128) if not chr(b).isalnum()) + bytes(b for b in range(32) if not chr(b).isspace())


def _letters(text: bytes) -> np.ndarray:
    """Codes of the text with a 0 before, between and after words.

    Punctuation is left out, and so are blanks between single letters.
    """
    codes = np.frombuffer(b"\0%b\0" % text.translate(_TABLE, _SKIPPED), np.uint8).astype(np.int32)
    blanks = np.flatnonzero(codes == 0)
    lengths = np.diff(blanks)
    keep = np.ones(len(codes), bool)
    keep[blanks[1:-1][(lengths[:-1] <= 2) & (lengths[1:] <= 2)]] = False
    return codes[keep]


def _triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of steps: the triple from each place, whether it lies in one word, its value."""
    word = np.cumsum(codes == 0, dtype=np.int32)
    for first, second in _STEPS:
        n = max(len(codes) - first - second, 0)
        triple = (codes[:n] * _CODES + codes[first:first + n]) * _CODES + codes[first + second:first + second + n]
        yield triple, (word[:n] == word[first + second:first + second + n]) & (codes[:n] > 0), _DISCOUNT ** (first + second - 2)


def word_margins(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The machine's value for the word after each 0; 0 where there is none."""
    total = np.zeros(len(codes), np.float32)
    for triple, inside, value in _triples(codes):
        total[:len(triple)] += weights[triple] * (inside * np.float32(value))
    starts = np.flatnonzero(codes == 0)
    return np.add.reduceat(total, starts) / np.sqrt(np.diff(np.append(starts, len(codes))))


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, triple and value of each subsequence of the words, scaled by length."""
    codes = np.frombuffer(b"\0" + b"\0".join(words), np.uint8).astype(np.int32)
    word = np.cumsum(codes == 0) - 1
    lengths = np.bincount(word)
    parts = [(word[:len(triple)][inside], triple[inside], np.full(inside.sum(), value)) for triple, inside, value in _triples(codes)]
    at, triples, values = map(np.concatenate, zip(*parts))
    return at, triples, values / np.sqrt(lengths[at])


def _kernel(words: list[bytes], landmarks: np.ndarray) -> np.ndarray:
    """Similarity of each word to each landmark, given the landmarks' subsequences."""
    out = np.zeros((len(words), len(landmarks)))
    for first in range(0, len(words), 500):
        part = words[first:first + 500]
        at, triples, values = _features(part)
        dense = np.zeros((len(part), landmarks.shape[1]), np.float32)
        np.add.at(dense, (at, triples), values)
        out[first:first + 500] = dense @ landmarks.T
    return out


def _fitted(features: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both classes of equal
    weight; each step solves for the examples inside the margin."""
    weight = np.where(labels > 0, 1 / max((labels > 0).sum(), 1), 1 / max((labels < 0).sum(), 1))
    inside = np.ones(len(labels), bool)
    for _ in range(30):
        x, w = features[inside], weight[inside]
        found = np.linalg.solve((x * w[:, None]).T @ x + penalty * np.eye(x.shape[1]), x.T @ (w * labels[inside]))
        now = labels * (features @ found) < 1
        if (now == inside).all():
            break
        inside = now
    return found


class ToxicWords:
    """Weights of three-letter subsequences, and the margin from which a word is toxic."""

    def __init__(self, weights: np.ndarray, cut: float):
        self.weights, self.cut = weights, cut

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """From 0 to 1 for each text; without words as for a harmless one."""
        parts = [_letters(text) for text in texts]
        margins = word_margins(np.concatenate(parts), self.weights)
        firsts = np.cumsum([0] + [int((p == 0).sum()) for p in parts[:-1]])
        odds = np.exp(_SLOPE * (np.maximum.reduceat(margins, firsts) - self.cut)) * THRESHOLD / (1 - THRESHOLD)
        return odds / (1 + odds)


def trained(toxic: list[bytes], clean: list[bytes], penalty: float = PENALTY, min_margin: float = MIN_MARGIN) -> ToxicWords:
    """Learns from texts of both classes; without toxic words to learn every score is low.

    A third of the texts is kept back to set the margin from which a word is toxic.
    """
    toxic_words, clean_words = ([_words(text) for text in texts] for texts in (toxic, clean))
    counts = [Counter(w for words in texts for w in set(words)) for texts in (toxic_words, clean_words)]
    share = len(toxic) / max(len(toxic) + len(clean), 1)

    def excess(word: bytes) -> float:
        expected = share * (counts[0][word] + counts[1][word])
        return (counts[0][word] - expected) / (expected + 1) ** 0.5

    surprise = {word: excess(word) for word in counts[0]}
    suspects = sorted((w for w in surprise if surprise[w] >= MIN_EXCESS), key=lambda w: (-surprise[w], w))[:LANDMARKS // 2]
    common = sorted(counts[1], key=lambda w: (zlib.crc32(w), w))
    if not suspects or not common:
        return ToxicWords(np.zeros(_CODES ** 3, np.float32), 1.0)
    landmarks = np.zeros((len(suspects) + min(len(common), LANDMARKS // 2), _CODES ** 3), np.float32)
    at, triples, values = _features(suspects + common[:LANDMARKS // 2])
    np.add.at(landmarks, (at, triples), values)
    size, turned = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = size > 1e-6 * size[-1]
    root = turned[:, kept] / np.sqrt(size[kept])

    learning = [[words for k, words in enumerate(texts) if k % 3] for texts in (toxic_words, clean_words)]
    culprits = [max(words, key=surprise.__getitem__) for words in learning[0] if words]
    culprits = [word for word in culprits if surprise[word] >= MIN_EXCESS] or suspects
    harmless = common[:6000]
    for _ in range(_ROUNDS):
        positive, negative = sorted(set(culprits)), sorted(set(harmless))
        features = _kernel(positive + negative, landmarks) @ root
        weights = ((root @ _fitted(features, np.repeat([1.0, -1.0], [len(positive), len(negative)]), penalty)) @ landmarks).astype(np.float32)
        worst = [_worst(texts, weights) for texts in learning]
        culprits = [word for margin, word in worst[0] if margin > min_margin] or culprits
        harmless = harmless + [word for _, word in worst[1]]
    high, low = (np.array([margin for margin, _ in _worst(texts[::3], weights)] or [0.0]) for texts in (toxic_words, clean_words))
    return ToxicWords(weights, _best_cut(low, high))


def _words(text: bytes) -> list[bytes]:
    """The text's words of at least three letters, as codes."""
    return [w for w in _letters(text).astype(np.uint8).tobytes().split(b"\0") if len(w) > 2]


def _worst(texts: list[list[bytes]], weights: np.ndarray) -> list[tuple[float, bytes]]:
    """The most toxic word of each text, with its margin."""
    out = []
    for words in filter(None, texts):
        codes = np.frombuffer(b"\0" + b"\0".join(words), np.uint8).astype(np.int32)
        margins = word_margins(codes, weights)
        out.append((float(margins.max()), words[int(margins.argmax())]))
    return out


def _best_cut(low: np.ndarray, high: np.ndarray) -> float:
    """The margin between both classes with the least cost, in the middle of the widest
    such gap. To reject a harmless text costs ``HARMLESS_COST`` times a missed toxic one."""
    low, high = np.sort(low), np.sort(high)
    cuts = np.unique(np.concatenate([low, high, [max(low[-1], high[-1]) + 0.1]]))
    cost = (HARMLESS_COST * (1 - np.searchsorted(low, cuts[:-1], "right") / len(low))
            + np.searchsorted(high, cuts[:-1], "right") / len(high))
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    widest = best[np.argmax(cuts[best + 1] - cuts[best])]
    return float(cuts[widest] + cuts[widest + 1]) / 2


def held_out() -> Column:
    """Documents whose labels are never learned from: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def learned(docs: DataFrame, labels: DataFrame) -> ToxicWords:
    """Trains on at most ``MAX_TRAINING_DOCS`` labelled documents of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null for unknown); documents
    that are held out don't count.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("known_doc"), "toxic")
    texts: list[list[bytes]] = []
    for toxic in (1, 0):
        chosen = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("known_doc"), "known_doc").limit(MAX_TRAINING_DOCS)
        rows = docs.select("doc_id", utf8()).join(F.broadcast(chosen), F.col("doc_id") == F.col("known_doc")).select("doc_id", "text")
        texts.append([bytes(text) for _, text in sorted(map(tuple, rows.collect()))])
    return trained(*texts)


def _scores(machine: ToxicWords, texts: pa.Array) -> np.ndarray:
    out, part, size = [np.zeros(0)], [], 0
    for text in texts:
        part.append((text.as_py() or "").encode())
        size += len(part[-1])
        if size > _CHUNK:
            out.append(machine.scores(part))
            part, size = [], 0
    return np.concatenate([*out, machine.scores(part)] if part else out)


def scored(docs: DataFrame, machine: ToxicWords) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, from the text alone. Null is an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(shared.value, batch.column(1)))], ["doc_id", "score"])
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return scored(docs, learned(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score at least ``THRESHOLD``."""
    shared = docs.sparkSession.sparkContext.broadcast(learned(docs, labels))
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch.column(at)) < THRESHOLD))
        release_memory()

    return docs.mapInArrow(run, docs.schema)
