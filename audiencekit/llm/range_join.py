"""Exact groups of nearly equal vectors by a range join in metric space.

Vectors are scaled to length one, where a cosine is a distance. Pivots cut the vectors of a
label into cells, each vector at home with its nearest pivot. By the triangle inequality a
vector has links across a border only if it lies within the range of it; there it also
visits the cell behind. Every two vectors that may be linked so meet in one cell, and cells
are joined on their own.

Vectors within half the range of their pivot, its core, are all linked with each other and
are only counted. Only what lies within one and a half ranges of the pivot visits them, so
a large group of near copies costs as much as other vectors do. Exact copies are one vector
from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.components import connected_components
from audiencekit.llm.prefix_forest import usable
from audiencekit.session import materialize

# Vectors of a label that are compared without pivots, and those at home in one task.
CELL_ROWS = 4096
# Cells of the whole table at most; beyond, cells are larger and split over more tasks.
MAX_CELLS = 2048
# Vectors of a label that its pivots are chosen from, and pivots given to its dense places.
SAMPLE_ROWS = 4096
DENSE_PIVOTS = 8
# Visitors compared at a time.
CHUNK = 1024
# Room for rounding in distances.
SAFE = 1e-9
CELL = ["size", "label", "cell", "shard"]


def choose_pivots(sample: np.ndarray, count: int, reach: float) -> np.ndarray:
    """Rows of `sample` as pivots: first the middle of its densest places, then spread ones.

    A place is dense if a fiftieth of the sample lies within half of `reach`. Pivots stand
    further apart than `reach`; there may be fewer than `count` and DENSE_PIVOTS together."""
    near = sample @ sample.T >= 1 - (reach / 2) ** 2 / 2
    free, chosen = np.ones(len(sample), dtype=bool), []
    for turn in range(count + DENSE_PIVOTS):
        if not free.any():
            break
        weight = (near & free).sum(axis=1) * free if turn < DENSE_PIVOTS else free
        best = int(np.argmax(weight))
        if turn < DENSE_PIVOTS and 50 * weight[best] < len(sample):
            continue
        chosen.append(best)
        free &= sample @ sample[best] < 1 - reach**2 / 2
    return sample[chosen]


def _pivots(classes: DataFrame, cell_rows: int, reach: float) -> dict[tuple[int, int], np.ndarray]:
    """Pivots of each (vector size, label) with more than `cell_rows` different vectors.

    At most MAX_CELLS such labels exist, and their pivots are as many again besides the dense ones."""
    counts = classes.groupBy("size", "label").agg(F.count("*").alias("rows"))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    rows = max(cell_rows, ceil(total / MAX_CELLS))
    large = materialize(counts.where(F.col("rows") > rows))
    drawn = classes.join(F.broadcast(large), ["size", "label"]).where(F.rand(5) * F.col("rows") < 2 * SAMPLE_ROWS)
    order = Window.partitionBy("size", "label").orderBy(F.xxhash64("key"))
    drawn = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_ROWS)

    def choose(table: pa.Table) -> pa.Table:
        found = choose_pivots(_units(table["v"].combine_chunks()), ceil(table["rows"][0].as_py() / rows), reach)
        columns = [pa.array([table[name][0].as_py()] * len(found), pa.int64()) for name in ("size", "label")]
        return pa.table([*columns, pa.array(found.tolist(), pa.list_(pa.float64()))], ["size", "label", "pivot"])

    groups = drawn.select("size", "label", "rows", "v").groupBy("size", "label")
    out: dict[tuple[int, int], list] = {}
    for row in groups.applyInArrow(choose, "size long, label long, pivot array<double>").collect():
        out.setdefault((row.size, row.label), []).append(row.pivot)
    return {key: np.array(pivots) for key, pivots in out.items()}


def _units(column: pa.Array) -> np.ndarray:
    """Vectors of one size, scaled to length one."""
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _at_home(classes: DataFrame, pivots, reach: float) -> DataFrame:
    """Add each vector's `home`, whether it is in the `core` there, and what it visits.

    `visits` names the cells of other vectors outside cores, `cores` those of cores; both
    only in one direction, so that two vectors meet once. Without pivots the home is 0."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes, core = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, bool)
            visits, cores = [[] for _ in homes], [[] for _ in homes]
            sizes, labels = batch["size"].to_numpy(), batch["label"].to_numpy()
            for (size, label), points in pivots.value.items():
                rows = np.flatnonzero((sizes == size) & (labels == label))
                if not len(rows):
                    continue
                cosines = _units(batch["v"].take(pa.array(rows))) @ points.T
                home = cosines.argmax(axis=1)
                distance = np.sqrt(np.maximum(2 - 2 * cosines, 0))
                inside = distance[np.arange(len(rows)), home] <= reach / 2 - SAFE
                # Distance from the plane between the home's pivot and each other one.
                apart = np.sqrt(np.maximum(2 - 2 * points @ points.T, 0))[home]
                border = (cosines[np.arange(len(rows)), home][:, None] - cosines) <= apart * (reach + SAFE)
                later = np.arange(len(points)) > home[:, None]
                in_reach = distance <= 1.5 * reach + SAFE
                homes[rows], core[rows] = home, inside
                for i, row in enumerate(rows):
                    if inside[i]:
                        cores[row] = np.flatnonzero(in_reach[i] & later[i]).tolist()
                    else:
                        visits[row] = np.flatnonzero(border[i] & later[i]).tolist()
                        cores[row] = np.flatnonzero(in_reach[i]).tolist()
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (visits, cores)]
            names = [*batch.schema.names, "home", "core", "visits", "cores"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(homes), pa.array(core), *lists], names)

    columns = "key long, size long, label long, id long, copies long, v array<double>"
    return classes.select("key", "size", "label", "id", "copies", "v").mapInArrow(
        place, f"{columns}, home long, core boolean, visits array<long>, cores array<long>"
    )


def _in_cells(placed: DataFrame, cell_rows: int) -> DataFrame:
    """Rows for each cell and shard: those at home there (`visitor` 0) and visitors (1).

    Cell 2p holds what is at home with pivot p outside its core, 2p + 1 the core. A cell
    with many vectors is dealt over shards. Its later shards are visited by those before,
    but not within a core."""
    cell = F.col("home") * 2 + F.col("core").cast("long")
    at_home = placed.withColumn("cell", cell)
    held = at_home.groupBy("size", "label", "cell").agg(F.ceil(F.count("*") / cell_rows).alias("shards"))
    held = materialize(held)
    columns = ["key", "id", "copies", "v"]
    own = at_home.join(held, ["size", "label", "cell"]).withColumn("shard", F.pmod(F.xxhash64("key"), "shards"))
    later = F.when((F.col("shard") < F.col("shards") - 1) & ~F.col("core"), F.sequence(F.col("shard") + 1, F.col("shards") - 1))
    inner = own.where(later.isNotNull()).select(*CELL[:3], F.explode(later).alias("shard"), F.lit(1).alias("visitor"), *columns)
    goals = F.concat(F.transform("visits", lambda p: p * 2), F.transform("cores", lambda p: p * 2 + 1))
    guests = placed.select("size", "label", F.explode(goals).alias("cell"), *columns).join(held, ["size", "label", "cell"])
    guests = guests.select(*CELL[:3], F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"), F.lit(1).alias("visitor"), *columns)
    return own.select(*CELL, F.lit(0).alias("visitor"), *columns).union(inner).union(guests)


class Cell:
    """The vectors at home in a cell, their links so far and the groups these form."""

    def __init__(self, core: bool, least: float):
        self.core, self.least = core, least
        self.parts: list[tuple] = []
        self.ready = False

    def _close(self) -> None:
        """Compare the vectors at home with each other, unless all are linked anyway."""
        self.keys, self.ids, self.copies, self.units = (np.concatenate(x) for x in zip(*self.parts))
        self.links = np.zeros(len(self.ids), np.int64)
        self.group = np.zeros(len(self.ids), np.int64) if self.core else np.arange(len(self.ids))
        self.ready = True
        for first in range(0, 0 if self.core else len(self.ids), CHUNK):
            linked = self.units @ self.units[first:first + CHUNK].T >= self.least
            linked[np.arange(first, first + linked.shape[1]), np.arange(linked.shape[1])] = False
            self.links += linked @ self.copies[first:first + CHUNK]
            for column in np.flatnonzero(linked.any(axis=0)):
                linked[first + column, column] = True
                self._join(linked[:, column])

    def _join(self, members: np.ndarray) -> int:
        """Make one group of those of `members`; returns its number."""
        groups = np.unique(self.group[members])
        if len(groups) > 1:
            self.group[np.isin(self.group, groups)] = groups[0]
        return int(groups[0])

    def add(self, keys: np.ndarray, ids: np.ndarray, copies: np.ndarray, units: np.ndarray) -> None:
        """Vectors at home here; all come before the first visitor."""
        self.parts.append((keys, ids, copies, units))

    def visit(self, keys: np.ndarray, ids: np.ndarray, copies: np.ndarray, units: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Compare visitors with those at home: (key, links, id, linked id) of each that has links."""
        if not self.ready:
            self._close()
        linked = self.units @ units.T >= self.least
        self.links += linked @ copies
        counts = self.copies @ linked
        for i in np.flatnonzero(counts):
            self._join(linked[:, i])
            yield int(keys[i]), int(counts[i]), int(ids[i]), int(self.ids[np.argmax(linked[:, i])])

    def finish(self) -> Iterator[tuple[int, int, int, int]]:
        """The same for those at home, linked with the first of their group."""
        if not self.ready:
            self._close()
        first = {}
        for key, links, own, group in zip(self.keys.tolist(), self.links.tolist(), self.ids.tolist(), self.group.tolist()):
            other = first.setdefault(group, own)
            if links or other != own:
                yield key, links, own, other


def _links(cells: DataFrame, least: float) -> DataFrame:
    """(key, links, a, b): links of each vector found in a cell, and one that joins it to its group."""

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["key", "links", "a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, cell = None, None
        for batch in batches:
            keys = np.stack([batch[column].to_numpy() for column in [*CELL, "visitor"]], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(keys)]):
                if (here := tuple(keys[first, :4])) != name:
                    if cell and (rows := list(cell.finish())):
                        yield table(rows)
                    name, cell = here, Cell(bool(here[2] % 2), least)
                for start in range(first, last, CHUNK):
                    part = batch.slice(start, min(CHUNK, last - start))
                    values = [part[column].to_numpy() for column in ("key", "id", "copies")]
                    if not keys[first, 4]:
                        cell.add(*values, _units(part["v"]))
                    elif rows := list(cell.visit(*values, _units(part["v"]))):
                        yield table(rows)
        if cell and (rows := list(cell.finish())):
            yield table(rows)

    together = cells.repartition(*CELL).sortWithinPartitions(*CELL, "visitor")
    return together.mapInArrow(run, "key long, links long, a long, b long")


def linked_vectors(
    vectors: DataFrame, least: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding",
    label_column: str | None = "label", cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Group vectors whose cosine is `least` (above 0) or more, among those of one label.

    Returns one row per input row: the id column, `n_links` (other vectors it is linked with
    directly) and `component_id`, the smallest id reachable by links, its own included.

    Vectors that are null, zero or hold a null or non-finite component, rows without a label
    and rows without an id have no links; without an id the component is null. Vectors of
    different lengths are never linked. Repeated rows count as one vector, but each is
    returned. Other columns are ignored. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    label = F.lit(0) if label_column is None else F.col(label_column)
    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), label.cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("v"))
    # Equal vectors are known by 128 bits.
    marks = {"mark_a": F.xxhash64("label", "v"), "mark_b": F.xxhash64(F.lit("second"), "v", "label")}
    known = usable(chosen.where("id is not null and label is not null"), "v").withColumns(marks)
    classes = known.groupBy(*marks).agg(
        F.first("label").alias("label"), F.first("v").alias("v"), F.min("id").alias("id"), F.countDistinct("id").alias("copies")
    )
    classes = materialize(classes.withColumn("size", F.size("v").cast("long")).withColumn("key", F.monotonically_increasing_id()))

    reach = sqrt(2 - 2 * least)
    pivots = spark.sparkContext.broadcast(_pivots(classes, cell_rows, reach))
    placed = materialize(_at_home(classes, pivots, reach))
    found = materialize(_links(_in_cells(placed, cell_rows), least))

    cores = materialize(placed.where("core").groupBy("size", "label", "home").agg(F.min("id").alias("first"), F.sum("copies").alias("total")))
    in_core = placed.where("core").join(cores, ["size", "label", "home"])
    counts = found.select("key", "links").union(in_core.select("key", F.col("total") - F.col("copies")))
    counts = counts.groupBy("key").agg(F.sum("links").alias("links"))
    edges = found.where("a <> b").select("a", "b").union(in_core.where("id <> first").select("id", "first"))
    groups = connected_components(materialize(edges))
    named = classes.join(counts, "key", "left").join(groups, classes.id == groups.node, "left").select(
        *marks, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    named = materialize(named)
    return chosen.withColumns(marks).join(named, list(marks), "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of `embeddings` of one label with a cosine of 0.93 or more; the smallest id of each is kept."""
    found = linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
