"""Hard negatives for contrastive training, found along a spanning tree of the anchors.

An anchor's positives are the rows of its label with the highest scores (inner
products); its hard negatives for one positive are the rows of other labels whose
score lies within a window below that positive's. All rows are searched, in blocks.

Within a block, the anchors form a tree of short edges. A row's score with a child
differs from its score with the parent by at most the edge's length times the row's
norm. So a row is scored with the child only where that range reaches into a window
that still takes rows; elsewhere the range is passed down, wider by one edge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermarts.llm.storage import stored

#: Anchors of one tree, and rows that one task searches with them.
TREE_ANCHORS, BLOCK_ROWS = 16_384, 32_768
#: Anchors times rows that are held as ranges at once.
RANGES = 4_000_000
#: Above this share of rows to be scored, a whole matrix product costs less.
DENSE = 0.1
SCALE = 256

_TREE = "size int, tree long, anchor_id long, label int, embedding array<double>, place int, parent int, level int, edge double"
_FOUND = "anchor_id long, target int, score long, vec_id long"


def whole_vectors(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors of one length as whole numbers: each component times ``scale``, rounded down."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(column), -1)


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's parent, level and distance to the parent in a least spanning tree; the first point is the root."""
    n, squares = len(points), np.einsum("ij,ij->i", points, points)
    parent, level, edge = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
    nearest, outside, last = np.full(n, np.inf), np.ones(n, bool), 0
    outside[0] = False
    for _ in range(n - 1):
        apart = np.maximum(squares + squares[last] - 2 * (points @ points[last]), 0)
        closer = outside & (apart < nearest)
        nearest[closer], parent[closer] = apart[closer], last
        last = int(np.argmin(np.where(outside, nearest, np.inf)))
        outside[last] = False
        level[last], edge[last] = level[parent[last]] + 1, np.sqrt(nearest[last])
    return parent, level, edge


def _trees(anchors: DataFrame, scale: int) -> DataFrame:
    """The anchors with their places in trees of similar size, parents before children."""
    count = anchors.count() // TREE_ANCHORS + 1

    def grown(table: pa.Table) -> pa.Table:
        parent, level, edge = spanning_tree(whole_vectors(table["embedding"], scale))
        order = np.argsort(level, kind="stable")
        place = np.argsort(order)
        added = {"place": place.astype(np.int32), "parent": place[parent].astype(np.int32), "level": level.astype(np.int32), "edge": edge}
        for name, values in added.items():
            table = table.append_column(name, pa.array(values))
        return table

    return (anchors.withColumn("tree", F.pmod(F.xxhash64("anchor_id"), F.lit(count)))
            .select("size", "tree", "anchor_id", "label", "embedding").groupBy("size", "tree").applyInArrow(grown, _TREE))


def _best(found: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` found rows of each anchor and target, and where the k-th of them stand."""
    found = found[np.lexsort((found["vec_id"], -found["score"], found["target"], found["place"]))]
    new = np.ones(len(found), bool)
    new[1:] = (found["place"][1:] != found["place"][:-1]) | (found["target"][1:] != found["target"][:-1])
    rank = np.arange(len(found)) - np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))
    found, rank = found[rank < k], rank[rank < k]
    return found, found[rank == k - 1]


def _search_block(anchors: pa.Table, rows: pa.Table, same_label: bool, k: int, scale: int) -> pa.Table:
    """Searches one block of rows with one tree of anchors."""
    kind = np.dtype([("place", "i8"), ("target", "i8"), ("score", "f8"), ("vec_id", "i8")])
    found = np.zeros(0, kind)
    if anchors.num_rows and rows.num_rows:
        anchors = anchors.sort_by("place")
        points, vectors = whole_vectors(anchors["embedding"], scale), whole_vectors(rows["embedding"], scale)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        anchor_ids, anchor_labels, parent, level, edge = (
            anchors[name].to_numpy() for name in ("anchor_id", "label", "parent", "level", "edge"))
        lows, highs = (np.array(anchors[name].to_pylist(), np.float64).reshape(len(points), -1) for name in ("lows", "highs"))
        norms, top = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), highs.max(axis=1)
        levels = np.split(np.arange(len(points)), np.flatnonzero(np.diff(level)) + 1)
        step = RANGES // len(points) + 1
        for first in range(0, len(ids), step):
            part = slice(first, first + step)
            middle, reach = np.zeros((2, len(points), len(ids[part])))
            bottom, hits = lows.min(axis=1), [found]
            for nodes in levels:
                up = parent[nodes]
                middle[nodes] = middle[up]
                # Half a point more covers rounding: scores are whole numbers.
                reach[nodes] = reach[up] + edge[nodes][:, None] * norms[part] + 0.5 if level[nodes[0]] else np.inf
                wanted = (labels[part] == anchor_labels[nodes][:, None]) == same_label
                wanted &= (middle[nodes] + reach[nodes] >= bottom[nodes][:, None]) & (middle[nodes] - reach[nodes] <= top[nodes][:, None])
                if not level[nodes[0]]:
                    wanted[:] = True
                node, row = np.nonzero(wanted)
                if len(node) > DENSE * wanted.size:
                    scores = (points[nodes] @ vectors[part].T)[node, row]
                else:
                    scores = np.einsum("ij,ij->i", points[nodes[node]], vectors[part][row])
                node = nodes[node]
                middle[node, row], reach[node, row] = scores, 0
                right = ((labels[part][row] == anchor_labels[node]) == same_label) & (ids[part][row] != anchor_ids[node])
                for target in range(lows.shape[1]):
                    inside = np.flatnonzero(right & (scores >= lows[node, target]) & (scores <= highs[node, target]))
                    hit = np.zeros(len(inside), kind)
                    hit["place"], hit["target"], hit["score"], hit["vec_id"] = node[inside], target, scores[inside], ids[part][row[inside]]
                    hits.append(hit)
            found, last = _best(np.concatenate(hits), k)
            lows[last["place"], last["target"]] = last["score"]
        found_ids = anchor_ids[found["place"]]
    else:
        found_ids = found["vec_id"]
    return pa.table({"anchor_id": found_ids.astype(np.int64), "target": found["target"].astype(np.int32),
                     "score": found["score"].astype(np.int64), "vec_id": found["vec_id"]})


def _search(rows: DataFrame, trees: DataFrame, same_label: bool, k: int, scale: int) -> DataFrame:
    """For each anchor and each of its score windows (``lows``, ``highs``), the first ``k``
    rows of the same label or of other ones, with their ``rank`` from 1.

    Each block of rows meets each tree in a task of its own; a task holds one of each.
    """
    n_trees = trees.agg(F.max("tree")).first()[0]
    n_blocks = max(rows.count() // BLOCK_ROWS + 1, rows.sparkSession.sparkContext.defaultParallelism)
    blocks = (rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_blocks)))
              .withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_trees or 0).cast("long")))))
    met = trees.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    key = ["size", "tree", "block"]
    found = met.groupBy(*key).cogroup(blocks.groupBy(*key)).applyInArrow(
        lambda anchors, block: _search_block(anchors, block, same_label, k, scale), _FOUND)
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor_ids: DataFrame, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels that score within ``window`` (per cent of
    the positive's score, bounds included): ``anchor_id``, ``positive_id``, ``rank``
    from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchor_ids`` names the
    anchors' ``vec_id``. Components are taken times ``scale`` and rounded down, so that
    scores are whole numbers; they are exact below 2^53. Equal scores go by ``vec_id``.

    A row with a null id, label or vector, or with a null or endless component, takes no
    part. Vectors of different lengths never meet. An anchor never meets its own id. An
    id that repeats counts as often as it occurs, but as an anchor once, with its least
    label and vector. An anchor without positives, or without rows in a window, gives
    no rows there, nor does an empty table.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).withColumn("size", F.size("embedding"))
    anchors = (rows.join(anchor_ids.select("vec_id").distinct(), "vec_id", "left_semi")
               .groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "size", "embedding")).alias("row"))
               .select("anchor_id", "row.*"))
    trees = stored(_trees(anchors, scale), "anchor-trees")
    anywhere = trees.withColumn("lows", F.array(F.lit(float("-inf")))).withColumn("highs", F.array(F.lit(float("inf"))))
    near = stored(_search(rows, anywhere, True, positives, scale).select(
        "anchor_id", (F.col("rank") - 1).alias("target"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives")
    bounds = near.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("target", "positive_score"))).alias("scores"))

    def limits(per_cent: int, missing: float):
        return F.array(*(F.coalesce(F.try_element_at("scores", F.lit(k)) * per_cent / 100, F.lit(missing)) for k in range(positives)))

    windows = trees.join(bounds, "anchor_id", "left").select(
        trees["*"], limits(window[0], float("inf")).alias("lows"), limits(window[1], float("-inf")).alias("highs"))
    far = _search(rows, windows, False, negatives, scale)
    return far.join(near, ["anchor_id", "target"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
