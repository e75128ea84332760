"""Hard negatives: vectors of another label that score nearly as high as the right ones.

Anchors that stand close together score alike. A spanning tree joins each anchor to a near
one, its parent. Scores at the parent, plus or minus the length of the edge times that of a
candidate, bound the candidate's score at the child; only candidates whose bounds reach what
is looked for are scored again. That is done twice: for the best vectors of the anchor's own
label, and then for those of other labels within a window below each of them.

Components become integers first, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencekit.session import materialize

# Candidates in a block, and anchors of one tree.
BLOCK_ROWS = 16_384
ANCHOR_ROWS = 1024
# A component is counted in steps of one by this.
SCALE = 256
# Lowest score of a negative, in percent of the positive's.
LEAST_PERCENT = 80


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent of each point in a shortest spanning tree (-1 for the first), and the order they were joined in."""
    parent = np.full(len(points), -1)
    nearest = np.full(len(points), np.inf)
    order, outside = np.zeros(len(points), np.int64), np.ones(len(points), bool)
    at = 0
    for turn in range(len(points)):
        order[turn], outside[at] = at, False
        distance = ((points - points[at]) ** 2).sum(axis=1)
        closer = outside & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
        at = int(np.argmin(np.where(outside, nearest, np.inf)))
    return parent, order


def score_down_tree(
    anchors: np.ndarray, candidates: np.ndarray, reaches: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(anchor, candidates scored, their scores) for each anchor.

    `reaches(anchor, low, high)` says which candidates may matter, given bounds for their
    scores. Bounds are kept for as long as an anchor has children to come. The largest
    branch comes last, so few anchors keep theirs at a time."""
    if not len(anchors) or not len(candidates):
        return
    parent, order = spanning_tree(anchors)
    below = np.ones(len(anchors), np.int64)
    children: list[list[int]] = [[] for _ in anchors]
    for i in order[:0:-1]:
        below[parent[i]] += below[i]
        children[parent[i]].append(int(i))
    lengths = np.sqrt((candidates * candidates).sum(axis=1))
    kept: dict[int, list] = {}
    stack = [int(order[0])]
    while stack:
        at = stack.pop()
        if parent[at] < 0:
            low, high = np.full(len(candidates), -np.inf), np.full(len(candidates), np.inf)
        else:
            above = kept[parent[at]]
            above[2] -= 1
            if not above[2]:
                del kept[parent[at]]
            edge = np.sqrt(((anchors[at] - anchors[parent[at]]) ** 2).sum())
            # A little wider, for what rounding may have lost.
            slack = edge * lengths * (1 + 1e-9) + 1e-3
            low, high = above[0] - slack, above[1] + slack
        rows = np.flatnonzero(reaches(at, low, high))
        scores = (candidates if len(rows) == len(candidates) else candidates[rows]) @ anchors[at]
        yield at, rows, scores
        if children[at]:
            low[rows] = high[rows] = scores
            kept[at] = [low, high, len(children[at])]
            stack += sorted(children[at], key=below.__getitem__, reverse=True)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, equal ones by smaller id."""
    if len(scores) > 4 * k:
        rows = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _side(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = table["v"].combine_chunks()
    return table["id"].to_numpy(), table["label"].to_numpy(), np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)


def _positives_in_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """(anchor, id, score): the best k vectors of each anchor's label among a block's."""

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        (ids, labels, vectors), (anchor_ids, anchor_labels, anchors) = _side(left), _side(right)

        def reaches(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = (labels == anchor_labels[at]) & (ids != anchor_ids[at])
            certain = low[same]
            return same & (high >= np.partition(certain, len(certain) - k)[len(certain) - k]) if len(certain) > k else same

        found = []
        for at, rows, scores in score_down_tree(anchors, vectors, reaches):
            found += [(anchor_ids[at], ids[rows[i]], scores[i]) for i in _best(scores, ids[rows], k)]
        return _table(found, ["anchor", "id", "score"])

    return find


def _negatives_in_block(k: int, percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """(anchor, positive, id, score): for each positive the best k vectors in its window among a block's."""

    def find(left: pa.Table, right: pa.Table) -> pa.Table:
        (ids, labels, vectors), (anchor_ids, anchor_labels, anchors) = _side(left), _side(right)
        positives = [[(x["id"], x["score"]) for x in row] for row in right["positives"].to_pylist()]

        def reaches(at: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            scores = [score for _, score in positives[at]]
            return (labels != anchor_labels[at]) & (100 * high >= percent * min(scores)) & (low <= max(scores))

        found = []
        for at, rows, scores in score_down_tree(anchors, vectors, reaches):
            for positive, score in positives[at]:
                inside = np.flatnonzero((percent * score <= 100 * scores) & (scores <= score))
                best = inside[_best(scores[inside], ids[rows[inside]], k)]
                found += [(anchor_ids[at], positive, ids[rows[i]], scores[i]) for i in best]
        return _table(found, ["anchor", "positive", "id", "score"])

    return find


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pa.table([pa.array(np.array(x, np.int64)) for x in columns], names)


def _searched(base: DataFrame, asked: DataFrame, find: Callable, schema: str) -> DataFrame:
    """Every block of `base` searched by every group of `asked`, each pair as one task's work."""
    blocks = F.lit(max(1, -(-base.count() // BLOCK_ROWS)))
    groups = F.lit(max(1, -(-asked.count() // ANCHOR_ROWS)))
    size = F.size("v").alias("size")
    left = base.select(
        size, F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), groups - 1)).alias("group"), *base.columns
    )
    right = asked.select(
        size, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.pmod(F.xxhash64("id"), groups).cast("int").alias("group"), *asked.columns
    )
    cells = ["size", "block", "group"]
    return left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInArrow(lambda a, b: find(a, b) if a.num_rows and b.num_rows else _table([], schema.replace(" long", "").split(", ")), schema)


def _top(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first k rows of each key by score, equal ones by smaller id, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = LEAST_PERCENT,
    scale: int = SCALE, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """Hard negatives among `vectors` for each row of `anchors` and each of its best positives.

    A component x counts as floor(scale * x), and a score is the inner product with the
    anchor. An anchor's positives are its `positives` highest other vectors of the same label.
    For each, the `negatives` highest of other labels with a score from `least_percent` of the
    positive's up to all of it are returned: (anchor_id, positive_id, rank from 1,
    negative_id, positive_score, negative_score). Ties go to the smaller id.

    Rows without an id, a label or a vector, or with a null or non-finite component take no
    part; only vectors of one length are compared. Of rows that share an id one counts. An anchor without
    positives gives nothing. Other columns are ignored. Scores are exact below 2^53.
    """

    def prepared(df: DataFrame) -> DataFrame:
        value = F.col(vector_column).cast("array<double>")
        rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), value.alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        steps = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
        return rows.where("id is not null and label is not null and size(v) > 0").where(finite).withColumn("v", steps).dropDuplicates(["id"])

    base, asked = materialize(prepared(vectors)), materialize(prepared(anchors))
    right = _top(_searched(base, asked, _positives_in_block(positives), "anchor long, id long, score long"), ["anchor"], positives)
    # As many as `positives` at most for each anchor.
    listed = right.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = materialize(asked.join(listed, "id"))
    wrong = _searched(base, asked, _negatives_in_block(negatives, least_percent), "anchor long, positive long, id long, score long")
    scores = asked.select(F.col("id").alias("anchor"), F.explode("positives").alias("p")).select("anchor", F.col("p.id").alias("positive"), F.col("p.score").alias("positive_score"))
    return _top(wrong, ["anchor", "positive"], negatives).join(scores, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
