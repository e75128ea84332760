"""Exact ranked search for words with a tree of balls over sparse document vectors.

A document is a vector with one integer weight for each query term it holds, and its score is
the inner product with the query's term counts. Documents are held in blocks, each with a
tree: a node knows the centre and the radius of its documents. No document of a node can
score more than the centre does plus the radius times the query's length. The search opens
the most promising node first and stops when no node can reach the best documents found.
Bounds are rounded upwards; scores are computed from integers only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.words import WordHasher, blocks, lower_ascii, punctuation_and_space
from audiencekit.session import materialize

# Query items searched for together; each such block reads the documents once.
ITEMS = 512
# Documents in a tree and in its leaves.
TREE_ROWS = 4096
LEAF_ROWS = 64
# How much a document's length counts, in percent of the usual length.
LENGTH_PERCENT = 75
SHARDS = 64
FOUND = "item long, score long, id long"


@dataclass
class Sparse:
    """Rows with integer values at few places. No row is empty."""

    starts: np.ndarray
    places: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> Sparse:
        """Some of the rows, in the order given."""
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(self.starts[:-1][rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return Sparse(starts, self.places[at], self.values[at])

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Inner product of each row with `vector`; exact if that holds integers."""
        return np.add.reduceat(self.values * vector[self.places], self.starts[:-1])


class BallTree:
    """Centres, radii and leaves of a block of sparse rows."""

    def __init__(self, rows: Sparse, width: int, leaf_rows: int = LEAF_ROWS):
        self.width, self.leaf_rows = width, leaf_rows
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, Sparse]] = {}
        self._grow(np.arange(len(rows)), rows)
        self.centres = np.array(self.centres)
        self.radii = np.array(self.radii)

    def _grow(self, numbers: np.ndarray, rows: Sparse) -> int:
        centre = np.bincount(rows.places, rows.values, self.width) / len(rows)
        squares = np.add.reduceat(rows.values.astype(np.float64) ** 2, rows.starts[:-1])
        distance = np.maximum(squares - 2 * rows.times(centre) + centre @ centre, 0)
        node = len(self.radii)
        self.centres.append(centre)
        # Room for what was lost when nearly equal squares were subtracted.
        self.radii.append(float(np.sqrt(distance.max() + 1e-9 * squares.max())))
        self.children.append(None)
        if len(rows) <= self.leaf_rows:
            self.leaves[node] = numbers, rows
            return node
        side = self._row(rows, int(distance.argmax()))
        across = squares - 2 * rows.times(side)
        along = rows.times(side - self._row(rows, int(across.argmax())))
        order = np.argsort(along, kind="stable")
        low, high = order[:len(order) // 2], order[len(order) // 2:]
        self.children[node] = self._grow(numbers[low], rows.take(low)), self._grow(numbers[high], rows.take(high))
        return node

    def _row(self, rows: Sparse, number: int) -> np.ndarray:
        """One row with all its places."""
        at = slice(rows.starts[number], rows.starts[number + 1])
        return np.bincount(rows.places[at], rows.values[at], self.width)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a number that no inner product with a row of the node exceeds."""
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        return (queries @ self.centres.T + lengths[:, None] * self.radii) * (1 + 1e-9) + 1


class Best:
    """The `k` best (score, id) of each item so far, equal scores by smaller id."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(items)]
        self.least = np.ones(items, np.int64)

    def search(self, tree: BallTree, ids: np.ndarray, queries: np.ndarray) -> None:
        """Look for better rows in a tree, best node first."""
        for item, bounds in enumerate(tree.bounds(queries)):
            open_nodes = [(-bounds[0], 0)]
            while open_nodes and -open_nodes[0][0] >= self.least[item]:
                node = heappop(open_nodes)[1]
                if children := tree.children[node]:
                    for child in children:
                        heappush(open_nodes, (-bounds[child], child))
                else:
                    numbers, rows = tree.leaves[node]
                    self._add(item, rows.times(queries[item]), ids[numbers])

    def _add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[item]
        if good.any():
            scores, ids = (np.concatenate(x) for x in zip(self.found[item], (scores[good], ids[good])))
            order = np.lexsort((ids, -scores))[:self.k]
            self.found[item] = scores[order], ids[order]
            if len(order) == self.k:
                self.least[item] = scores[order[-1]]


def _hasher() -> WordHasher:
    """Terms are runs of a-z, 0-9 and characters beyond ASCII, with A-Z lower-cased."""
    return WordHasher(punctuation_and_space(), lower_ascii())


def _query_terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All terms of some query texts, in order, and how often each text holds each."""
    hash_words = _hasher()
    found = [np.zeros(0, np.uint64)] * len(texts)
    for first, last, data, bounds in blocks(pa.array(texts, pa.string())):
        hashes, starts = hash_words(data, bounds)
        found[first:last] = [hashes[a:b] for a, b in zip(starts[:-1], starts[1:])]
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
    counts = [np.bincount(np.searchsorted(terms, x), minlength=len(terms)) for x in found]
    return terms, np.array(counts, np.int64).reshape(len(texts), len(terms))


def _term_counts(texts: DataFrame, terms) -> DataFrame:
    """(id, n, terms, counts) of each text: its number of terms, and how often it holds the query terms it has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_words, known = _hasher(), terms.value
        for batch in batches:
            for first, last, data, bounds in blocks(batch["text"]):
                hashes, starts = hash_words(data, bounds)
                places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[places] == hashes
                rows = np.repeat(np.arange(last - first), np.diff(starts))[hit]
                keys, counts = np.unique(rows * len(known) + places[hit], return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(last - first + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int64())) for x in (keys % len(known), counts)]
                columns = [batch["id"].slice(first, last - first), pa.array(np.diff(starts), pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"])

    return texts.mapInArrow(run, "id long, n long, terms array<long>, counts array<long>")


def _best_of_task(counted: DataFrame, shared, k: int) -> DataFrame:
    """(item, score, id): the best documents of each item in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, documents, length = shared.value
        best = Best(len(queries), k)
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_ROWS):
                part = batch.slice(start, TREE_ROWS)
                terms, counts = part["terms"], part["counts"]
                starts = terms.offsets.to_numpy().astype(np.int64)
                places, times = (x.values.to_numpy()[starts[0]:starts[-1]] for x in (terms, counts))
                norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * part["n"].to_numpy() * documents // length
                score = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(norm, np.diff(starts)))
                rows = Sparse(starts - starts[0], places, weights[places] * score)
                best.search(BallTree(rows, len(weights)), part["id"].to_numpy(), queries)
        for item, (scores, ids) in enumerate(best.found):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item)), pa.array(scores), pa.array(ids)], ["item", "score", "id"])

    return counted.mapInArrow(run, FOUND)


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", items_at_once: int = ITEMS,
) -> DataFrame:
    """The `k` best rows of `docs` for each row of `items`: (item column, rank from 1, id column, score).

    A term's weight falls with the number of documents that hold it; its repeats in a document
    count less and less, and less in long documents. Only scores above 0 count, equal ones go
    by ascending id.

    A null text has no terms. Items without known terms have no rows. Every row of `docs`
    is a document of its own, also where rows repeat; rows without an id count in the
    statistics and are never found. Other columns are ignored. Terms are known by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = items.select(F.col(item_column).alias("item_id"), F.col(item_text_column).alias("text"))
    parts = max(1, -(-asked.count() // items_at_once))
    results = []
    for part in range(parts):
        # About `items_at_once` rows come to the driver at a time.
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        terms, queries = _query_terms([row.text for row in rows])
        if len(terms):
            numbers = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)], f"item long, item_id {asked.schema['item_id'].dataType.simpleString()}")
            results.append(_search_part(texts, terms, queries, k).join(F.broadcast(numbers), "item").select("item_id", "rank", "id", "score"))
    if not results:
        results = [asked.join(texts, F.lit(False)).select("item_id", F.lit(1).alias("rank"), "id", F.lit(0).cast("long").alias("score"))]
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found.withColumnsRenamed({"item_id": item_column, "id": id_column})


def _search_part(texts: DataFrame, terms: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    context = texts.sparkSession.sparkContext
    counted = materialize(_term_counts(texts, context.broadcast(terms)))
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    # As many rows as the queries have terms.
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    shared = context.broadcast((queries, weights, documents, length))
    found = _best_of_task(counted.where("size(terms) > 0 and id is not null"), shared, k)
    order = (F.desc("score"), "id")
    # First among a part of the tasks' results, so that no task gets all of them.
    few = Window.partitionBy("item", F.pmod(F.xxhash64("id"), F.lit(SHARDS))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(few)).where(F.col("rank") <= k)
    return found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten `documents` that match each `benchmark` item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
