"""Groups of near vectors, ranked search and hard negatives against brute force."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from audiencekit.llm.hard_negatives import mine, spanning_tree
from audiencekit.llm.range_join import choose_pivots, linked_vectors
from audiencekit.llm.ranked_search import search
from tests.llm.rows import odd_texts, table, text

ODD = [
    (9000, None, 1), (9001, [0.0] * 16, 1), (9002, [float("nan")] * 16, 1), (9003, [None] * 16, 1), (9004, [1.0], 1), (9005, [1.0] * 16, None),
    (None, [1.0] * 16, 1), (9006, [], 1),
]
SCHEMA = "vec_id long, embedding array<double>, label int, key int, cell int, v int, size int"


def near_groups(seed: int, rows: int = 1500) -> np.ndarray:
    """Random vectors; a third of them stand around one point, others in pairs and chains."""
    random = np.random.default_rng(seed)
    out = random.standard_normal((rows, 16))
    out[: rows // 3] = out[0] + 0.1 * random.standard_normal((rows // 3, 16))
    for i in range(rows // 3, rows // 2):
        out[i] = out[i - 1] + 0.35 * random.standard_normal(16)
    out[rows - 40 : rows - 20] = out[rows - 20 :]
    return out


@pytest.mark.parametrize("cell_rows", [100, 4096])
def test_near_vectors_equal_brute_force(spark, cell_rows):
    vectors = near_groups(3)
    labels = np.random.default_rng(4).choice([1, 1, 1, 2], len(vectors))
    rows = [(i * 3, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    df = spark.createDataFrame([(*row, 1, 2, 3, 4) for row in [*rows, *ODD, rows[5]]], SCHEMA)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    while True:
        lowest = np.minimum(group, np.where(linked, group, len(group)).min(axis=1))
        if (lowest == group).all():
            break
        group = lowest
    found = {row.vec_id: (row.n_links, row.component_id) for row in linked_vectors(df, cell_rows=cell_rows).collect()}
    assert {i * 3: found[i * 3] for i in range(len(vectors))} == {i * 3: (int(linked[i].sum()), int(group[i]) * 3) for i in range(len(vectors))}
    assert found[9001] == (0, 9001) and found[9005] == (0, 9005) and found[None] == (0, None) and found[9004] == (0, 9004)
    assert linked_vectors(df, cell_rows=cell_rows).count() == len(rows) + len(ODD) + 1
    assert linked_vectors(df.limit(0)).collect() == []


def test_dense_places_get_a_pivot():
    vectors = near_groups(5)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    pivots = choose_pivots(units, 4, 0.374)
    assert (units[:500] @ pivots[0] > 1 - 0.187**2 / 2).mean() > 0.6
    assert ((pivots @ pivots.T)[np.triu_indices(len(pivots), 1)] < 1 - 0.374**2 / 2).all()


def scores_of(docs: list[tuple], item: str | None) -> list[tuple[int, int]]:
    """Each document's score, term by term."""
    terms = lambda x: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    counted = [(i, Counter(terms(x))) for i, x in docs]
    filled = [(i, c) for i, c in counted if c]
    total = sum(sum(c.values()) for _, c in filled)
    out = []
    for i, c in filled:
        m = 25 + 75 * sum(c.values()) * len(filled) // total
        score = 0
        for term in terms(item):
            weight = floor(1000 * log((2 * len(filled) + 2) / (2 * sum(term in other for _, other in filled) + 1)))
            score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * m))
        if score > 0 and i is not None:
            out.append((-score, i))
    return [(i, -score) for score, i in sorted(out)]


def test_search_equals_scoring_every_document(spark):
    docs = [(100 + i, text(i, 5 + i % 90)) for i in range(300)] + odd_texts()
    docs += [(1000 + i, "Rolo müsand twice twice") for i in range(15)]
    items = {1: text(7, 30), 2: "one TWO two", 3: "", 4: None, 5: "unheard of", 6: "twice", 7: "漢字 ka-lor!"}
    asked = spark.createDataFrame([(*row, 1) for row in items.items()], "item_id int, text string, doc_id int")
    found: dict = {}
    for row in search(table(spark, docs).repartition(5), asked, items_at_once=3).orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row.rank == len(found[row.item_id])
    assert found == {i: best for i, item in items.items() if (best := scores_of(docs, item)[:10])}
    assert search(table(spark, docs).limit(0), asked).collect() == [] == search(table(spark, docs), asked.limit(0)).collect()


def test_negatives_equal_brute_force(spark):
    vectors = near_groups(8, 600)
    labels = np.random.default_rng(9).integers(0, 4, len(vectors))
    vectors[100:110] = vectors[90]
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    df = spark.createDataFrame([(*row, 1, 2, 3, 4) for row in [*rows, *ODD, rows[5], (700, [0.0] * 16, 9)]], SCHEMA)
    steps = np.vstack([np.floor(vectors * 256), np.zeros((1, 16))]).astype(np.int64)
    ids = np.array([*range(len(vectors)), 9001])
    labels = np.append(labels, 1)
    expected = set()
    for anchor in range(0, 600, 20):
        scores = steps @ steps[anchor]
        order = np.lexsort((ids, -scores))
        same = [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]
        for p in same:
            window = [i for i in order if labels[i] != labels[anchor] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected |= {(anchor, int(ids[p]), rank + 1, int(ids[i]), int(scores[p]), int(scores[i])) for rank, i in enumerate(window[:5])}
    found = mine(df, df.where("vec_id % 20 = 0 and vec_id < 600 or vec_id >= 700")).where("anchor_id < 600")
    assert {tuple(row) for row in found.collect()} == expected and len(expected) > 300
    assert mine(df.limit(0), df.limit(0)).collect() == []


def test_spanning_tree_is_shortest():
    points = np.array([[0.0], [10.0], [1.0], [11.0], [3.0]])
    parent, order = spanning_tree(points)
    assert parent.tolist() == [-1, 4, 0, 1, 2] and sorted(order.tolist()) == list(range(5))
