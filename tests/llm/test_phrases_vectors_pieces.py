"""Collocations, hard negatives and SentencePiece ids against plain implementations.

All texts and vectors are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import sentencepiece

from ordermarts.llm import collocations, hard_negatives, piece_bpe

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def expected_collocations(rows, min_count, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        total = sum(n for phrase, n in count.items() if len(phrase) == 1)
        found = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= min_count}
        inside = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= count[p[i:i + k]]}
        scored = []
        for phrase in found.keys() - inside:
            a = found[phrase]
            score, _, left, right = min((1000 * a * total // (count[phrase[:k]] * count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                        for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, phrase.decode(), -a, left, right, total, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 500)
    rng = random.Random(4)
    words = ["a", "b", "C", "dé", "e\x1cf", "ß", "the", "of", "\xa0", "x'y"]
    rows = [(None, None), ("de", ""), ("de", " \t.\n,"), ("en", "the of " * 3000)]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "! "]) for _ in range(rng.randint(1, 60)))
        rows.append((rng.choice(["en", "en", "de", None]), text + rng.choice(["", " one fixed phrase here", " fixed phrase"])))
    docs = spark.createDataFrame([(*row, "extra") for row in rows], "lang string, text string, phrase string").repartition(3)
    for min_count, top in ((20, 2000), (60, 7)):
        found = sorted(map(tuple, collocations.collocations(docs, min_count, 5, top).collect()))
        assert found == expected_collocations(rows, min_count, top) and len(found) > 5
    assert collocations.collocations(docs.where("false")).count() == 0


def test_collocations_of_rare_words_come_first(spark, monkeypatch):
    """Phrases that can't be among the best are not listed, and shards of a task share a row."""
    monkeypatch.setattr(collocations, "SHARD_WORDS", 500)
    monkeypatch.setattr(collocations, "RARE_WORDS", 1)
    monkeypatch.setattr(collocations, "RARE_TIMES", 2)
    listed, best = [], collocations._best
    monkeypatch.setattr(collocations, "_best", lambda *args: listed.append(args) or best(*args))
    rng = random.Random(5)
    rows = []
    for i in range(400):
        common = " ".join(rng.choice(["the", "of", "and", "to"]) for _ in range(30))
        rows.append(("en", f"{common} rare{i % 12} pair{i % 12} {common}. red{i % 8} the fox{i % 8}"))
        rows.append(("de", f"{common} {common}. {common} selten{i % 12}"))
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    for top, passes in ((6, 2), (40, 2)):
        listed.clear()
        found = sorted(map(tuple, collocations.collocations(docs, 20, 5, top).collect()))
        assert found == expected_collocations(rows, 20, top) and len(listed) == passes

    every = np.full(collocations.MAP_BITS // 64 + 1, 2 ** 64 - 1, np.uint64)
    ends = collocations._word_map(spark.createDataFrame([("en", "rare1"), ("en", "pair1")], "lang string, phrase string"))
    texts = docs.where("lang = 'en'").selectExpr("lang", "cast(text as binary) as text")
    rows = collocations._listed(texts, every, ends, 2).collect()
    assert {row.phrase for row in rows if row.whole} == {"rare1 pair1"}
    assert all({"rare1", "pair1"} & set(row.phrase.split()) for row in rows)
    assert sum(row.phrase == "rare1 pair1" for row in rows) <= 16 and len(rows) < 200


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "RANGES", 3000)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6))
    rows = [(k, k % 4, (centres[k % 3] + rng.normal(size=6) * 0.4).astype(np.float32).tolist()) for k in range(700)]
    rows += [(700 + k, k % 4, rows[20][2]) for k in range(60)]
    odd = [(900, None, rows[0][2]), (901, 1, None), (902, 1, [None] * 6), (903, 1, [float("nan")] * 6), (904, 1, [float("inf")] * 6),
           (None, 1, rows[0][2]), (910, 1, [9.0, 9.0])]
    vectors = spark.createDataFrame([(*row, 1) for row in rows + odd], "vec_id long, label int, embedding array<float>, rank int")
    found = sorted(map(tuple, hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 10 = 0")).collect()))
    points = np.floor(np.array([row[2] for row in rows]) * 256).astype(np.int64)
    ids, labels = np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
    expected = []
    for anchor in np.flatnonzero(ids % 10 == 0):
        scores = points @ points[anchor]
        order = [k for k in np.lexsort((ids, -scores)) if k != anchor]
        for positive in [k for k in order if labels[k] == labels[anchor]][:5]:
            best = scores[positive]
            right = [k for k in order if labels[k] != labels[anchor] and 30 * best <= 100 * scores[k] <= 90 * best][:10]
            expected += [(ids[anchor], ids[positive], rank, ids[k], best, scores[k]) for rank, k in enumerate(right, 1)]
    assert found == sorted(tuple(map(int, row)) for row in expected) and len(found) > 500
    assert hard_negatives.hard_negatives(vectors.where("false"), vectors).count() == 0


def test_spanning_tree():
    points = np.array([[0, 0], [10, 0], [1, 0], [9, 0], [9, 1]], float)
    parent, level, edge = hard_negatives.spanning_tree(points)
    assert (parent.tolist(), level.tolist(), edge.tolist()) == ([0, 3, 0, 2, 3], [0, 3, 1, 2, 3], [0, 1, 1, 8, 1])


def test_piece_tokens(spark, monkeypatch):
    monkeypatch.setattr(piece_bpe, "MAX_WORDS", 300)
    known, rng = sentencepiece.SentencePieceProcessor(model_file=MODEL), random.Random(6)
    parts = ["▁", " ", "  ", "a", "er", "the", "ing", "\n", "\t", ".", "..", "12", "é", "日本", "🙂", "x́", "\0", "<s>", "<0x0A>", "²", "'s", "�"]
    texts = [None, "", " ", " " * 70, "a" * 5000, "\n\n"] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    docs = spark.createDataFrame([(k, text, 0) for k, text in enumerate(texts)], "doc_id long, text string, ids int")
    ids = piece_bpe.encoded(docs, MODEL)
    back = {row.doc_id: row.text for row in piece_bpe.decoded(ids, MODEL).collect()}
    for row in ids.collect():
        assert row.ids == known.encode(texts[row.doc_id] or "") and back[row.doc_id] == known.decode(row.ids)
    assert piece_bpe.round_trip_digests(docs.where("false"), MODEL).count() == 0
