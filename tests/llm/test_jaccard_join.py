"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from audiencekit.llm.components import connected_components
from audiencekit.llm.jaccard_join import keep_one_of_each_group, linked_in_cell, parity, similar_texts, with_possible_partner
from tests.llm.rows import changed, odd_texts, table, text


def groups_of(sets: dict, percent: int) -> dict:
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def shingles(value: str | None, width: int) -> set:
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), value or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_equal_a_comparison_of_all_pairs(spark, width, percent):
    base = [text(seed, 5 + 37 * seed) for seed in range(6)]
    rows = [(10 * i + j, changed(x, j, min(j, len(x.split()))) if j else x) for i, x in enumerate(base) for j in range(9)]
    rows += [(1000 + i, x) for i, x in odd_texts() if i and i != 12]
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in similar_texts(table(spark, rows), width, percent).collect()}
    sets = {i: shingles(x, width) for i, x in rows}
    groups = groups_of(sets, percent)
    assert found == {i: (len(sets[i]), groups[i]) for i in sets}


def test_odd_rows_and_empty_table(spark):
    rows = similar_texts(table(spark, odd_texts())).collect()
    assert len(rows) == len(odd_texts())
    assert {row.component_id for row in rows if row.doc_id in (5, 12)} == {5}
    assert {row.component_id for row in rows if row.doc_id is None} == {None}
    assert similar_texts(table(spark, [])).collect() == []
    kept = keep_one_of_each_group(spark, table(spark, odd_texts()), "")
    ids = [row.doc_id for row in kept.collect()]
    assert set(ids) == {1, 2, 3, 4, 5, 6, 7, 8, 9, None} and ids.count(None) == 2


def test_one_row_of_a_repeated_leading_document_stays(spark):
    rows = [(1, text(1, 40))] * 3 + [(1, text(1, 40).replace(" ", "  ", 1)), (1, text(2, 40)), (2, text(1, 40)), (3, text(3, 40)), (None, "a b"), (None, "a b")]
    kept = keep_one_of_each_group(spark, table(spark, rows), "").collect()
    assert sorted((row.doc_id or 0, row.text.split()[0] if row.doc_id else "") for row in kept) == sorted(
        [(1, text(1, 40).split()[0]), (1, text(2, 40).split()[0]), (3, text(3, 40).split()[0]), (0, ""), (0, "")]
    )


def test_parity_keeps_every_similar_pair():
    random = np.random.default_rng(3)
    for size in (1, 2, 9, 40, 300, 2000):
        grams = np.unique(random.integers(0, 2**63, size, dtype=np.uint64))
        other = np.concatenate((grams[size // 20:], random.integers(0, 2**63, size // 25, dtype=np.uint64)))
        alone = random.integers(0, 2**63, size, dtype=np.uint64)
        sets = [grams, np.unique(other), np.unique(alone)]
        near = with_possible_partner(np.array([len(x) for x in sets]), [parity(x) for x in sets], 90)
        assert near[0] and near[1]


def test_cell_links_form_one_star_per_group():
    sets = [np.arange(100, dtype=np.uint64) + np.uint64(shift) for shift in (0, 3, 6, 500, 502)]
    assert sorted(linked_in_cell(np.array([7, 3, 5, 9, 8]), sets, 90)) == [(3, 5), (3, 7), (8, 9)]


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 101), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 200: 200}
