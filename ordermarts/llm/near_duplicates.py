"""Near-duplicate documents by MinHash with tensored tables.

Documents are compared as sets of five-word shingles. For each of two
collections, a document gets ten short keys of three minhashes; each pair of
keys, one from either collection, is a key of one of 100 tables. So 60 minhashes
do the work of 600.

Documents with equal sets count once. Within a table's bucket no pairs are
listed: every member is compared with the bucket's hub, the member that shares
most buckets with others, and with its first member. A candidate becomes a link
only if the whole sets are alike enough. The most promising candidate of each
document is tried first, the others only where they would join two components.

Two members of a larger bucket can be alike to each other alone. So the members of
buckets that still hold several components are joined on their rarer shingles. In any
order of all shingles, the first one that two sets have in common bounds how many
they can share, so no pair that is alike enough is left out. With rare shingles first, texts
that merely share a template do not meet.

Stored tables are joined by sorting, never broadcast: their files are much smaller
than their rows, which would all have to fit into the driver's memory.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermarts.llm.components import components
from ordermarts.llm.storage import stored
from ordermarts.llm.texts import map_rows, plain_words, shingle_ids, utf8, word_ids

SHINGLE = 5
#: Sets are linked if their intersection has this percentage of their union.
PERCENT = 85
KEYS = 10
MINHASHES = 3
#: Members with the same shingle that one part of the join on shingles handles.
_PART = 1000
_RANDOM = np.random.default_rng(7)
_MASKS, _FACTORS = (_RANDOM.integers(0, 2 ** 64, (2 * KEYS * MINHASHES, 1), np.uint64) for _ in range(2))


def shingles(text: bytes) -> np.ndarray:
    """Sorted identifiers of the text's shingles; a shorter text is one shingle."""
    words = plain_words(text)
    return np.unique(shingle_ids(word_ids(words), min(SHINGLE, len(words)))) if words else np.zeros(0, np.uint64)


def short_keys(found: np.ndarray) -> np.ndarray:
    """The keys of a set, those of the second collection after those of the first."""
    least = np.full((len(_MASKS), 1), 2 ** 64 - 1, np.uint64)
    for first in range(0, len(found), 4096):
        hashed = (found[first:first + 4096] ^ _MASKS) * (_FACTORS | np.uint64(1))
        least = np.minimum(least, hashed.min(axis=1, keepdims=True))
    parts = least.reshape(2 * KEYS, MINHASHES)
    return np.array([xxhash.xxh3_64_intdigest(part.tobytes()) for part in parts], np.uint64).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, a digest of the set (null if it is empty) and its keys."""
    def start():
        def rows(doc_id, text):
            found = shingles(text)
            if len(found):
                yield doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), short_keys(found).tolist()
            else:
                yield doc_id, 0, None, None

        return rows

    return map_rows(docs.select("doc_id", utf8()), start, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _shared_buckets(sets: DataFrame) -> DataFrame:
    """Bucket and member of all buckets with several members, and how many they have."""
    first = sets.select("member", F.slice("keys", KEYS + 1, KEYS).alias("others"), F.posexplode(F.slice("keys", 1, KEYS)).alias("i", "u"))
    members = first.select("member", "i", "u", F.posexplode("others").alias("j", "v")).select(
        F.xxhash64("i", "j", "u", "v").alias("bucket"), "member")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return members.join(sizes.hint("merge"), "bucket")


def _candidates(buckets: DataFrame) -> DataFrame:
    """Each member with the hub and the first member of each of its buckets."""
    fame = buckets.groupBy("member").agg(F.sum(F.log2("n")).alias("fame"))
    chosen = buckets.join(fame.hint("merge"), "member").groupBy("bucket").agg(
        F.max(F.struct("fame", F.negative("member").alias("least")))["least"].alias("hub"), F.min("member").alias("first"))
    pairs = buckets.join(chosen.hint("merge"), "bucket").select("member", F.explode(F.array(F.negative("hub"), "first")).alias("other"))
    return (pairs.where("member != other").select(F.least("member", "other").alias("a"), F.greatest("member", "other").alias("b"))
            .groupBy("a", "b").agg(F.count("*").alias("tables")))


def _undecided(buckets: DataFrame, found: DataFrame) -> DataFrame:
    """``member`` and ``component`` of all in buckets with more than two members and several components."""
    placed = buckets.where("n > 2").join(found.hint("merge"), F.col("member") == F.col("node"), "left").select(
        "bucket", "member", F.coalesce("component", "member").alias("component"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return placed.join(several.hint("merge"), "bucket", "left_semi").select("member", "component").distinct()


def _rarer_shingles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The shingles of each member that can be the first it has in common with a similar
    member of another component, rare ones first.

    ``rest`` counts the shingles from this one on that other components have too,
    ``holders`` the members with the shingle, and ``usual`` tells whether the member
    belongs to the component that has it most often.
    """
    def start():
        def rows(member, component, text):
            found = shingles(text)
            yield member, component, len(found), found.view(np.int64).tolist()

        return rows

    read = members.join(texts.hint("merge"), F.col("member") == F.col("doc_id")).select("member", "component", "text")
    sets = stored(map_rows(read, start, "member long, component long, size long, shingles array<long>"), "shingles")
    held = sets.select("member", "component", "size", F.explode("shingles").alias("shingle"))
    # Counted by component first, so that a shingle of very many components needs little memory.
    common = stored(held.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.sum("n").alias("holders"), F.count("*").alias("components"), F.max(F.struct("n", "component"))["component"].alias("most"))
        .where("components > 1").drop("components"), "common-shingles")
    ordered = held.join(common.hint("merge"), "shingle").groupBy("member", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct("holders", "shingle", "most"))).alias("shared"))
    placed = ordered.where(100 * F.size("shared") >= PERCENT * F.col("size")).select(
        "member", "component", "size", F.size("shared").alias("n_shared"), F.posexplode("shared").alias("place", "at"))
    return placed.select("member", "component", "size", (F.col("n_shared") - F.col("place")).alias("rest"), "at.holders", "at.shingle",
                         (F.col("at.most") == F.col("component")).alias("usual")).where(100 * F.col("rest") >= PERCENT * F.col("size"))


def _pairs_by_shingles(rarer: DataFrame) -> DataFrame:
    """All pairs from different components whose sets can be alike enough."""
    parts = F.floor(F.col("holders") / _PART).cast("int")
    larger = rarer.select("shingle", "usual", F.pmod(F.xxhash64("member"), parts + 1).cast("int").alias("part"),
                          *(F.col(c).alias(f"{c}_b") for c in ("member", "component", "size", "rest")))
    # The smaller set of a pair shares at least this much of itself. Two members of the usual component need not meet.
    smaller = rarer.where((100 + PERCENT) * F.col("rest") >= 2 * PERCENT * F.col("size")).select(
        "shingle", F.explode(F.when(F.col("usual"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("usual"),
        F.sequence(F.lit(0), parts).alias("parts"), "member", "component", "size", "rest")
    met = smaller.withColumn("part", F.explode("parts")).drop("parts").join(larger.hint("merge"), ["shingle", "usual", "part"]).where(
        (F.col("component") != F.col("component_b")) & (F.struct("size", "member") < F.struct("size_b", "member_b"))
        & ((100 + PERCENT) * F.least("rest", "rest_b") >= PERCENT * (F.col("size") + F.col("size_b"))))
    return met.select(F.least("member", "member_b").alias("a"), F.greatest("member", "member_b").alias("b")).distinct()


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose whole sets are alike enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def start():
        def rows(a, b, text_a, text_b):
            one, other = shingles(text_a), shingles(text_b)
            common = len(np.intersect1d(one, other, assume_unique=True))
            if 100 * common >= PERCENT * (len(one) + len(other) - common):
                yield a, b

        return rows

    return map_rows(pairs.select("a", "b").join(left.hint("merge"), "a").join(right.hint("merge"), "b").select("a", "b", "text_a", "text_b"), start, "a long, b long")


def _edges(found: DataFrame) -> DataFrame:
    """Each node linked with its component: the same groups as all links found so far, in fewer steps."""
    return found.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _across(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs whose members lie in different components."""
    one = found.select(F.col("node").alias("a"), F.col("component").alias("component_a"))
    other = found.select(F.col("node").alias("b"), F.col("component").alias("component_b"))
    return pairs.join(one.hint("merge"), "a", "left").join(other.hint("merge"), "b", "left").where(
        F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select(pairs.columns)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the least ``doc_id`` reachable over
    links, its own included) and ``kept`` (whether it is that one).

    Texts without words are linked with nothing. Equal texts fall together, and
    rows without an id stay alone.
    """
    signed = stored(signatures(docs), "signatures")
    known = signed.where("digest is not null and doc_id is not null")
    sets = stored(known.groupBy("digest").agg(F.min(F.struct("doc_id", "keys")).alias("least")).select(
        "digest", F.col("least.doc_id").alias("member"), F.col("least.keys").alias("keys")), "sets")
    buckets = stored(_shared_buckets(sets), "buckets")
    pairs = stored(_candidates(buckets), "pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("involved")).distinct()
    texts = stored(docs.select("doc_id", utf8()).join(involved.hint("merge"), F.col("doc_id") == F.col("involved"), "left_semi"), "texts")
    best = pairs.groupBy("b").agg(F.max(F.struct("tables", "a")).alias("best")).select(F.col("best.a").alias("a"), "b")
    links = stored(_links(best, texts), "links")
    found = components(links)
    found = components(_edges(found).unionAll(stored(_links(_across(pairs, found), texts), "links")))
    rarer = stored(_rarer_shingles(_undecided(buckets, found), texts), "rarer-shingles")
    found = components(_edges(found).unionAll(stored(_links(_pairs_by_shingles(rarer), texts), "links")))

    members = sets.join(found.hint("merge"), F.col("member") == F.col("node"), "left").select(
        F.col("digest").alias("set_digest"), F.coalesce("component", "member").alias("component"))
    placed = signed.join(members.hint("merge"), (F.col("digest") == F.col("set_digest")) & F.col("doc_id").isNotNull(), "left")
    component = F.coalesce("component", "doc_id")
    return placed.select("doc_id", "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("dropped"))
    return docs.join(dropped.hint("merge"), docs.doc_id == dropped.dropped, "left_anti")
