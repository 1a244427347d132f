"""Each operator against a plain implementation on small made-up texts.

The texts hold nulls, empty and long ones, repeats and odd characters.
"""

from __future__ import annotations

import os
import random
import re
import tempfile
import time
import zlib
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermarts.llm import (byte_bpe, decontaminate, host_rules, line_dedup, near_duplicates, repeated_passages, shards, token_counts,
                            token_files, toxicity)
from ordermarts.llm.components import _towards_least, components
from ordermarts.llm.storage import stored

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "Mi", "ré", "su", "tän", "b"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made up for these tests."""
    rng = random.Random(5)
    shared = sentence(rng, 40)
    out: list[str | None] = [None, "", " ", "short", "\n\n", "a" * 400, "ab" * 300, "日本語 текст 🙂 x́ 's don't\t12"]
    for k in range(40):
        lines = [sentence(rng, rng.randint(5, 60)) for _ in range(rng.randint(1, 5))]
        if k % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), shared + (" !" if k % 2 else ""))
        out.append("\n".join(lines))
    out += [out[10], out[10], out[11] + " more", sentence(rng, 4000)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, f"host{k % 3}" if k % 7 else None, "extra") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, items string").repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, items string")


def by_id(df) -> dict:
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def test_byte_tokens(docs, none, texts):
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    for doc_id, row in by_id(byte_bpe.round_trip(docs, RANKS)).items():
        assert row.ids == known.encode_ordinary(texts[doc_id] or "") and row.text == (texts[doc_id] or "")
    ids = byte_bpe.encoded(docs, RANKS)
    assert {k: r.text for k, r in by_id(byte_bpe.decoded(ids, RANKS)).items()} == {k: t or "" for k, t in enumerate(texts)}
    assert byte_bpe.round_trip(none, RANKS).count() == 0


def test_token_files(spark, docs, none, texts, tmp_path):
    token_files.write_token_files(docs, WORDS, f"{tmp_path}/ids")
    rows, known, start = by_id(token_files.read_token_files(spark, f"{tmp_path}/ids")), Tokenizer.from_file(WORDS), 0
    for doc_id, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids + [1]
        assert rows[doc_id].start == start and np.frombuffer(rows[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)
    token_files.write_token_files(none, WORDS, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packed_blocks():
    rng = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 1000):
        for high in (1, 2, 50_000, 2 ** 32):
            ids = rng.integers(0, high, n, dtype=np.uint64).astype(np.uint32)
            ids[:n // 50] = 2 ** 32 - 1
            assert (token_files.unpack(token_files.pack(ids)) == ids).all()
            assert (token_files.unpack(token_files.pack(ids), n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_edited_counts(texts, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 30)
    count, rng = token_counts.token_counter(RANKS), random.Random(3)
    for text in texts[:30]:
        text = text or ""
        tree = token_counts.TokenTree(text, count)
        for _ in range(8):
            start, length, new = rng.randint(-1, len(text) + 2), rng.randint(0, 50), rng.choice(["", " x", "don't\n", "é" * 90])
            tree.replace(start, length, new)
            start = min(max(start, 0), len(text))
            text = text[:start] + new + text[min(start + length, len(text)):]
            assert tree.text == text and tree.n_tokens == count(text)


def test_passages(spark, docs, texts):
    items = [("a", " ".join(texts[12].split()[3:20])), ("b", "SHORT"), ("c", None), ("d", ""), ("a2", " ".join(texts[12].split()[5:30]))]
    table = spark.createDataFrame(items, "item_id string, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = decontaminate.words((text or "").encode())
        for k in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[k:k + 10])].add(item)
    rows = by_id(decontaminate.passage_report(decontaminate.found_passages(docs, table)))
    kept = by_id(decontaminate.without_passages(docs, table, max_share=0.9))
    for doc_id, text in enumerate(texts):
        words, hit, found = decontaminate.words((text or "").encode()), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        row = rows[doc_id]
        assert (row.n_words, row.n_hit, row.items_sha256) == (len(words), len(hit), sha256(",".join(sorted(found)).encode()).hexdigest())
        if not hit:
            assert kept[doc_id].text == text
        elif len(hit) <= 0.9 * len(words):
            assert len(decontaminate.words(kept[doc_id].text.encode())) == len(words) - len(hit)
    assert rows[12].contaminated and 3 not in kept


def test_passages_of_a_large_benchmark(spark, texts, monkeypatch):
    """Rows without an id or with a repeated one stay apart, however many automata there are."""
    rows = [(None, texts[12]), (None, texts[13]), (7, texts[12]), (7, texts[14])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(str(k), " ".join(texts[12].split()[k:k + 12])) for k in range(6)], "item_id string, text string")
    one = sorted(map(str, decontaminate.passage_report(decontaminate.found_passages(docs, items)).collect()))
    monkeypatch.setattr(decontaminate, "MAX_ITEM_CHARS", 100)
    several = decontaminate.passage_report(decontaminate.found_passages(docs, items)).collect()
    assert len(one) == 4 and sorted(map(str, several)) == one


def test_host_rules(docs, none):
    rows = by_id(host_rules.judged_documents(docs))
    assert rows[0].base_failed and rows[0].n_words == 0 and not rows[0].kept
    assert rows[51].n_words == 4000 and rows[51].kept
    assert len({row.host_rate for row in rows.values()}) <= 4 and all(0 < row.host_rate < 1 for row in rows.values())
    assert host_rules.repeated_words("a b c d e f g h x a b c d e f g h".encode().split()) == 16
    assert host_rules.judged_documents(none).count() == 0


def test_shared_lines(docs, none, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    dropped = 0
    for doc_id, row in by_id(line_dedup.without_shared_lines(docs)).items():
        lines = (texts[doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        assert (row.n_lines, row.n_dropped, row.text, row["items"]) == (len(lines), len(lines) - len(kept), "\n".join(kept), "extra")
        dropped += row.n_dropped
    assert dropped and line_dedup.without_shared_lines(none).count() == 0


def test_shards(docs, none, texts):
    rows = by_id(shards.shard_report(docs))
    slots = defaultdict(list)
    for doc_id, text in enumerate(texts):
        row, data = rows[doc_id], (text or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data)) and row.grown_shard in (row.shard, 40)
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert shards.shard_report(none).count() == 0
    again = by_id(shards.shard_report(docs.repartition(7, "text")))
    assert {k: row.slot for k, row in again.items()} == {k: row.slot for k, row in rows.items()}


def test_shards_keep_columns_of_any_name(spark, docs, tmp_path):
    named = docs.withColumn("shard", F.col("doc_id")).withColumn("bucket", F.lit("b"))
    shards.write_shards(named, f"{tmp_path}/shards", 3)
    back = shards.read_shards(spark, f"{tmp_path}/shards", named.schema).select("record.*")
    assert back.columns == named.columns and sorted(map(str, back.collect())) == sorted(map(str, named.collect()))


def test_repeated_passages(docs, none, texts):
    seen, rows = set(), by_id(repeated_passages.without_repeated_passages(docs))
    for doc_id, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        assert rows[doc_id].kept == bytes(b for at, b in enumerate(data) if at not in gone)
        assert rows[doc_id].n_spans == sum(at - 1 not in gone for at in gone)
    assert repeated_passages.without_repeated_passages(none).count() == 0


def test_common_passages_are_dealt_out_by_content(docs):
    plan = repeated_passages.repeated_places(docs)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(bucket#\d+L?, content#\d+L?", plan)


def test_near_duplicates(docs, none, texts):
    rows = by_id(near_duplicates.near_duplicates(docs))
    sets = [{tuple(w[k:k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))} for w in ((t or "").encode().lower().split() for t in texts)]
    group = list(range(len(texts)))
    for _ in range(4):
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and 100 * len(one & other) >= 85 * len(one | other):
                    group[a] = min(group[a], group[b])
    assert [rows[k].component_id for k in range(len(texts))] == group
    assert [rows[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_duplicates_within_a_template(spark):
    """300 made-up texts share a template (0.80 alike); every two of them share more (0.86)."""
    rng = random.Random(11)

    def part(n):
        return " ".join(str(rng.randrange(10 ** 9)) for _ in range(n))

    template, rows = part(404), []
    for first in range(0, 300, 2):
        both = f"{template} {part(16)}"
        rows += [(first, f"{both} {part(34)}"), (first + 1, f"{both} {part(34)}")]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[k].component_id for k in range(300)] == [k - k % 2 for k in range(300)]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 102), (102, 100), (7, 7)], "a long, b long")
    found = {row.node: row.component for row in components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 102: 100}


def test_stored_edges_are_not_broadcast(spark, scratch_dir):
    path = os.path.join(scratch_dir, "few-edges")
    spark.range(1, 50).selectExpr("id as a", "id - 1 as b").write.parquet(path)
    plan = _towards_least(spark.read.parquet(path), True)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_stored_buckets_are_not_broadcast(spark, scratch_dir):
    path = os.path.join(scratch_dir, "few-sets")
    spark.range(40).selectExpr("id as member", "transform(sequence(1, 20), k -> id % 7 + k) as keys").write.parquet(path)
    buckets = near_duplicates._shared_buckets(spark.read.parquet(path))
    plan = near_duplicates._candidates(buckets)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_storing_leaves_no_shuffle_files(spark, docs):
    def kept():
        return {f for folder, _, files in os.walk(tempfile.gettempdir()) if "blockmgr-" in folder for f in files if f.startswith("shuffle_")}

    before = kept()
    stored(docs.repartition(3, "doc_id"), "docs")
    for _ in range(50):
        if not kept() - before:
            break
        time.sleep(0.1)
    assert not kept() - before


def test_toxic_words(spark, none):
    """The insults and all sentences are made up for this test."""
    rng = random.Random(9)
    rows, labels = [], []
    for doc_id in range(900):
        toxic = doc_id % 4 == 0
        words = sentence(rng, 60).split()
        if toxic:
            words.insert(rng.randint(0, 60), rng.choice(["grumpfex", "zwockel"]))
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(toxic)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    held = [row for row in toxicity.toxicity_report(docs, known).collect() if row.held_out]
    assert len(held) > 200 and sum(row.predicted == (row.doc_id % 4 == 0) for row in held) >= 0.97 * len(held)
    machine = toxicity.learned(docs, known)
    plain, dotted, spaced, harmless, empty = machine.scores([b"ka zwockel lo", b"ka z.w.o.c.k.e.l lo", b"ka z w o c k e l lo", b"ka lo mi", b""])
    assert min(plain, dotted, spaced) >= 0.7 > max(harmless, empty)
    assert toxicity.toxicity_report(none, known).count() == 0
