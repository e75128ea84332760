"""Nearest neighbours of vectors with a forest of sorted hash strings.

Every tree gives each vector a string of 64 bits: on which side of 64 random planes it
lies. The strings of a block of vectors are kept sorted, so all strings that begin like a
query's stand next to each other. A search starts at the longest prefix that the query
shares with any string, in all trees at once, and shortens it bit by bit, again in all trees
together, until enough candidates have been met. These are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.session import materialize

BITS = 64
TREES = 60
# Vectors in a block, and queries that visit it together.
BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
# Share of a block that a query is compared with, and the fewest vectors.
CANDIDATE_SHARE = 0.4
LEAST_CANDIDATES = 400


class Forest:
    """Sorted hash strings of a block of vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 7):
        size = vectors.shape[1]
        # Planes at right angles, as far as the vectors have room for them.
        turns = np.random.default_rng(seed).standard_normal((trees, -(-BITS // size), size, size))
        self.planes = [np.concatenate(list(np.linalg.qr(tree)[0]), axis=1)[:, :BITS] for tree in turns]
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One 64-bit string for each tree and vector."""
        sides = (np.packbits(vectors @ planes > 0, axis=1) for planes in self.planes)
        return np.array([side.view(">u8")[:, 0] for side in sides], dtype=np.uint64)

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query, the rows that share the longest prefixes with it: `least` or more, if there are so many."""
        strings = self.strings(queries)
        low = np.zeros(strings.shape, dtype=np.int64)
        high = np.full(strings.shape, self.sorted.shape[1], dtype=np.int64)
        open_queries = np.ones(len(queries), dtype=bool)
        for free in range(BITS):
            at = np.flatnonzero(open_queries)
            if not len(at):
                break
            mask = np.uint64((1 << free) - 1)
            for tree, known in enumerate(self.sorted):
                own = strings[tree, at]
                low[tree, at] = np.searchsorted(known, own & ~mask, "left")
                high[tree, at] = np.searchsorted(known, own | mask, "right")
            open_queries[at] = (high[:, at] - low[:, at]).sum(axis=0) < least
        low[:, open_queries], high[:, open_queries] = 0, self.sorted.shape[1]
        for i in range(len(queries)):
            met = np.zeros(self.sorted.shape[1], dtype=bool)
            for rows, first, last in zip(self.order, low[:, i], high[:, i]):
                met[rows[first:last]] = True
            yield np.flatnonzero(met)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of double-precision numbers."""
    return np.array(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(column), -1)


def nearest_in_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, share: float
) -> Iterator[tuple[int, int, float]]:
    """(query id, vector id, cosine) of the k best candidates of each query in one block."""
    forest = Forest(vectors)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    least = max(LEAST_CANDIDATES, int(share * len(vectors)))
    for query_id, query, rows in zip(query_ids, queries, forest.candidates(queries, least)):
        rows = rows[ids[rows] != query_id]
        # Sums over each row alone, so equal vectors get equal scores wherever they stand.
        scores = (vectors[rows] * query).sum(axis=1) / (norms[rows] * np.sqrt((query * query).sum()))
        for i in np.lexsort((ids[rows], -scores))[:k]:
            yield int(query_id), int(ids[rows[i]]), float(scores[i])


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has only finite components and is not zero."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(value.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(value, lambda x: x != 0))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
    share: float = CANDIDATE_SHARE,
) -> DataFrame:
    """The k nearest rows of `vectors` by cosine found for each row of `queries`.

    Returns (query_id, rank from 1, the id column, score), nearest first, ties to the
    smaller id; a query's own row is left out. Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do rows without an id; only vectors of the same
    length are compared. Repeated rows count once.

    Of equal vectors only the k + 1 smallest ids can be in a result; the others are set
    aside first, so many copies of one vector cost nothing. The rest is dealt into blocks of
    about BLOCK_ROWS, each searched with its own forest by every group of queries.
    """

    def prepared(df: DataFrame) -> DataFrame:
        clean = usable(df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v")), "v")
        return clean.where("id is not null").dropDuplicates(["id"])

    same = Window.partitionBy("v").orderBy("id")
    base = materialize(prepared(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy"))
    asked = materialize(prepared(queries))
    blocks = F.lit(max(1, -(-base.count() // BLOCK_ROWS)))
    groups = F.lit(max(1, -(-asked.count() // QUERY_ROWS)))
    size = F.size("v").alias("size")
    base_cells = base.select(
        size, F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), groups - 1)).alias("group"), "id", "v"
    )
    asked_cells = asked.select(
        size, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.pmod(F.xxhash64("id"), groups).cast("int").alias("group"), "id", "v"
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            sides = [(t["id"].to_numpy(), _matrix(t["v"].combine_chunks())) for t in (left, right)]
            found = list(nearest_in_block(*sides[0], *sides[1], k, share))
        names, kinds = ["query_id", "id", "score"], [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*found) if found else ([], [], []), kinds)], names=names)

    cells = ["size", "block", "group"]
    found = base_cells.groupBy(*cells).cogroup(asked_cells.groupBy(*cells)).applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of `embeddings` for every fiftieth vector id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
