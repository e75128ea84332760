"""Exact n-gram Jaccard join: groups of texts whose sets of word n-grams are nearly equal.

1. Texts with equal sets become one class, so copies cost nothing further.
2. All n-grams have one global order: those that stand out as frequent in the whole table
   come last, and among the others long ones come first, since few texts share them by
   chance. Two sets that are similar enough share one of the first few n-grams of each (a
   set's prefix); classes that share such an n-gram meet in the cell of the smallest class
   that has it.
3. Texts that only share a passage meet as well. Each set has a short bit string, which gives
   a lower bound for the number of n-grams that two sets do not share; sets without a
   possible partner leave the cell before any n-grams are sent there.
4. A cell stores its sets in a prefix tree. One walk over the tree compares every set with
   all others: sets below a node share the overlap counted down to it, and a subtree is
   left as soon as the n-grams that remain cannot reach the threshold.
5. The links found are joined into components.

A cell with many n-grams is cut into shards that meet pair by pair in separate tasks. An
n-gram is a 64-bit number: its length, inverted, then a hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.components import connected_components
from audiencekit.llm.tally import bucket_of, tally
from audiencekit.llm.words import WordHasher, blocks, chain, lower_ascii, mix, white_space, windows
from audiencekit.session import materialize

# N-grams of one shard; a cell with more than two shards' worth is split.
SHARD_NGRAMS = 250_000
# Elements of the largest membership table a task builds.
TABLE_CELLS = 1 << 24
# Bits of an n-gram's number that hold its hash.
HASH_BITS = 57


class NgramSets:
    """The set of word n-grams of each text of an Arrow column, in order.

    A text with fewer words than `width` has its whole sequence of words as one n-gram; a
    text without words, or a null, has an empty set."""

    def __init__(self, width: int):
        self.width = width
        self.hash_words = WordHasher(white_space(), lower_ascii())

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        for first, last, data, bounds in blocks(column):
            hashes, starts, lengths = self.hash_words.with_lengths(data, bounds)
            grams, begins = windows(hashes, starts, self.width)
            if len(grams):
                through = np.concatenate(([0], np.cumsum(lengths)))
                sums = through[self.width:] - through[:-self.width]
                first_words = np.repeat(starts[:-1] - begins[:-1], np.diff(begins)) + np.arange(len(grams))
                grams = _numbered(grams, sums[first_words])
            for i in range(last - first):
                words = hashes[starts[i]:starts[i + 1]]
                if 0 < len(words) < self.width:
                    gram = chain(np.array([len(words)], np.uint64), *(words[j:j + 1] for j in range(len(words))))
                    yield _numbered(gram, lengths[starts[i]:starts[i + 1]].sum(keepdims=True))
                else:
                    yield np.unique(grams[begins[i]:begins[i + 1]])


def _numbered(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """N-grams as numbers that sort from long to short."""
    longest = (1 << (64 - HASH_BITS)) - 1
    shortness = (longest - np.minimum(lengths, longest)).astype(np.uint64)
    return (shortness << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS))


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """0 for buckets about as full as others, and one more for each doubling above."""
    usual = 2 * counts.mean() + 8
    return np.log2(np.maximum(counts / usual, 1)).astype(np.uint8)


def needed_overlap(size: int | np.ndarray, other: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Smallest intersection with which two sets of these sizes reach the threshold."""
    return -(-percent * (size + other) // (100 + percent))


def parity(grams: np.ndarray) -> bytes:
    """Bits that say whether an odd number of n-grams fell on each; two to four bits an n-gram.

    Two sets differ in at least as many n-grams as their strings differ in bits. A string
    becomes that of half the length when its halves are combined with exclusive or."""
    bits = 1 << max(6, int(2 * len(grams) - 1).bit_length())
    odd = np.bincount((mix(grams) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def with_possible_partner(sizes: np.ndarray, strings: list[bytes], percent: int) -> np.ndarray:
    """Which sets of a cell may be similar to another, by size and parity."""
    found = np.zeros(len(sizes), dtype=bool)
    lengths = np.array([len(x) for x in strings])
    rows_of = {length: np.flatnonzero(lengths == length) for length in set(lengths.tolist())}
    tables = {
        length: np.frombuffer(b"".join(strings[i] for i in rows), np.uint64).reshape(len(rows), -1) for length, rows in rows_of.items()
    }
    for length, rows in rows_of.items():
        # Similar sets have strings of the same length, or one of twice the other.
        others, table = rows, tables[length]
        if 2 * length in tables:
            longer = tables[2 * length]
            others = np.concatenate((rows, rows_of[2 * length]))
            table = np.concatenate((table, longer[:, :length // 8] ^ longer[:, length // 8:]))
        for i, row in enumerate(rows[:len(others) - 1]):
            rest = others[i + 1:]
            total = sizes[row] + sizes[rest]
            allowed = total - 2 * needed_overlap(sizes[row], sizes[rest], percent)
            close = np.bitwise_count(table[i] ^ table[i + 1:]).sum(axis=1, dtype=np.int64) <= allowed
            if close.any():
                found[row] = True
                found[rest[close]] = True
    return found


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in parts]))).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _prefixes(texts: DataFrame, width: int, percent: int, levels) -> DataFrame:
    """(id, n, set_a, set_b, prefix, parity) of each text: size and 128-bit key of its set, and more about it."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, level = NgramSets(width), levels.value
        for batch in batches:
            sizes, keys, prefixes, strings = [], [], [], []
            for grams in sets(batch["text"]):
                n = len(grams)
                sizes.append(n)
                keys.append((np.bitwise_xor.reduce(grams), chain(grams).sum()) if n else (0, 0))
                strings.append(parity(grams))
                order = np.argsort(level[bucket_of(grams)], kind="stable")
                prefixes.append(grams[order[:n - -(-percent * n // 100) + 1 if n else 0]])
            keys = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            columns = [batch["id"], pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), _lists(prefixes)]
            columns.append(pa.array(strings, pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set_a", "set_b", "prefix", "parity"])

    return texts.mapInArrow(describe, "id long, n long, set_a long, set_b long, prefix array<long>, parity binary")


def _sets(texts: DataFrame, width: int, wanted) -> DataFrame:
    """(id, grams) of the texts whose id may be among the wanted ones."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, buckets = NgramSets(width), wanted.value
        for batch in batches:
            ids = batch["id"].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            keep = pa.array(buckets[bucket_of(ids)] > 0)
            batch = batch.filter(keep)
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch["id"], _lists(list(sets(batch["text"])))], ["id", "grams"])

    return texts.mapInArrow(read, "id long, grams array<long>")


def _column(name: str) -> Callable[[pa.RecordBatch], Iterator[np.ndarray]]:
    """For `tally`: the values of one column."""
    return lambda batch: iter([batch[name].to_numpy(zero_copy_only=False).astype(np.int64)])


def _possible(df: DataFrame, column: str, buckets) -> DataFrame:
    """Rows whose value of `column` may be among the counted ones."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(buckets.value[bucket_of(batch[column].to_numpy())] > 0))

    return df.mapInArrow(keep, df.schema)


def linked_in_cell(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of one cell that are similar, directly or through others.

    The result has at most one link for each set: (its group's smallest id, its id)."""
    sizes = np.array([len(x) for x in sets])
    grams, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    # Only n-grams of several sets can overlap. The most frequent ones come first, so that
    # similar sets share long paths from the root.
    ranks = np.full(len(grams), -1)
    by_count = np.argsort(-counts, kind="stable")[:int((counts > 1).sum())]
    ranks[by_count] = np.arange(len(by_count))
    ranks = ranks[places]
    owners, ranks = owners[ranks >= 0], ranks[ranks >= 0]
    order = np.lexsort((ranks, owners))
    ranks = ranks[order]
    ends = np.cumsum(np.bincount(owners, minlength=len(sets)))
    paths = [ranks[a:b] for a, b in zip(np.concatenate(([0], ends[:-1])), ends)]
    leaves = sorted(range(len(sets)), key=lambda i: paths[i].astype(">i4").tobytes())
    lengths = np.array([len(paths[i]) for i in leaves])
    leaf_sizes = sizes[leaves]

    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    step = max(1, TABLE_CELLS // max(1, len(by_count)))
    for base in range(0, len(sets), step):
        probes = range(base, min(base + step, len(sets)))
        has = np.zeros((len(by_count), len(probes)), dtype=np.uint8)
        for j, i in enumerate(probes):
            has[paths[i], j] = 1
        # A node is a range of leaves that agree down to a depth, with the probes still in
        # question and their overlap with the path so far.
        nodes = [(0, len(leaves), 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while nodes:
            low, high, depth, alive, overlap = nodes.pop()
            one, two = paths[leaves[low]], paths[leaves[high - 1]]
            shared = min(len(one), len(two))
            differ = np.flatnonzero(one[depth:shared] != two[depth:shared])
            end = depth + int(differ[0]) if len(differ) else shared
            if end > depth:
                overlap = overlap + has[np.ix_(one[depth:end], alive)].sum(axis=0, dtype=np.int64)
            left = int(lengths[low:high].max()) - end
            needed = needed_overlap(sizes[base + alive], int(leaf_sizes[low:high].min()), percent)
            reach = overlap + left >= needed
            alive, overlap = alive[reach], overlap[reach]
            if not len(alive):
                continue
            # Leaves that end here come first in the range.
            leaf = low
            while leaf < high and lengths[leaf] == end:
                close = overlap >= needed_overlap(sizes[base + alive], leaf_sizes[leaf], percent)
                mine = root(leaves[leaf])
                for other in alive[close]:
                    found = root(base + int(other))
                    if found != mine:
                        parent[max(found, mine)] = mine = min(found, mine)
                leaf += 1
            while leaf < high:
                token = paths[leaves[leaf]][end]
                a, b = leaf + 1, high
                while a < b:
                    middle = (a + b) // 2
                    a, b = (middle + 1, b) if paths[leaves[middle]][end] == token else (a, middle)
                nodes.append((leaf, a, end, alive, overlap))
                leaf = a

    groups: dict[int, list[int]] = {}
    for i in range(len(sets)):
        groups.setdefault(root(i), []).append(int(ids[i]))
    return [(min(g), i) for g in groups.values() if len(g) > 1 for i in set(g) if i != min(g)]


def _by_cell(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, int, list[int], list]]:
    """Leader, cell, ids and values of each cell, whose rows follow each other."""
    key, ids, values = None, [], []
    for batch in batches:
        found = batch[column]
        if pa.types.is_list(found.type):
            flat, bounds = found.values.to_numpy(), found.offsets.to_numpy()
            found = [flat[a:b].copy() for a, b in zip(bounds[:-1], bounds[1:])]
        else:
            found = found.to_pylist()
        for *row, i, value in zip(*(batch[name].to_pylist() for name in ("leader", "cell", "id")), found):
            if row != key:
                if key:
                    yield *key, ids, values
                key, ids, values = row, [], []
            ids.append(i)
            values.append(value)
    if key:
        yield *key, ids, values


def _together(cells: DataFrame) -> DataFrame:
    return cells.repartition("leader", "cell").sortWithinPartitions("leader", "cell")


def _partnered(cells: DataFrame, percent: int) -> DataFrame:
    """The (leader, cell, id) of `cells` (with n and parity) that may have a partner in their cell."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for leader, cell, ids, values in _by_cell(batches, "about"):
            sizes = np.array([value["n"] for value in values])
            kept = np.array(ids)[with_possible_partner(sizes, [value["parity"] for value in values], percent)]
            if len(kept):
                columns = [np.full(len(kept), leader), np.full(len(kept), cell), kept]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["leader", "cell", "id"])

    about = F.struct("n", "parity").alias("about")
    return _together(cells.select("leader", "cell", "id", about)).mapInArrow(keep, "leader long, cell long, id long")


def _linked(cells: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found in `cells` (leader, cell, id, grams)."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, ids, sets in _by_cell(batches, "grams"):
            if pairs := linked_in_cell(np.array(ids), sets, percent):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], ["a", "b"])

    return _together(cells).mapInArrow(links, "a long, b long")


def _in_cells(members: DataFrame) -> DataFrame:
    """Give each (leader, id, n) the cells it is compared in.

    A leader with few n-grams has one cell. Otherwise its members are dealt over shards by
    id, and each two shards meet in a cell."""
    large = members.groupBy("leader").agg(F.sum("n").alias("total")).where(F.col("total") > 2 * SHARD_NGRAMS)
    large = materialize(large.select("leader", F.ceil(F.col("total") / SHARD_NGRAMS).alias("shards")))
    shard = F.pmod(F.xxhash64("id"), F.col("shards"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("shards") - 1),
        lambda other: F.least(shard, other) * F.col("shards") + F.greatest(shard, other),
    )
    own = shard * F.col("shards") + shard
    cells = F.when(F.col("shards").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.array_remove(pairs, own))
    return members.join(large, "leader", "left").select("leader", "id", F.explode(cells).alias("cell"))


def similar_texts(
    docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group texts whose sets of word n-grams have a Jaccard similarity of `percent` or more.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    Returns one row per input row: the id column, `n_shingles` (size of its set) and
    `component_id`, the smallest id reachable by links, its own included.

    A null or empty text has an empty set and links to nothing. Rows that share an id count
    as one document with several texts. Rows with a null id link to nothing and have a null
    `component_id`. Other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = NgramSets(width)
    counts = tally(texts.select("text"), lambda batch: _joined(sets(batch["text"])))
    levels = spark.sparkContext.broadcast(frequency_levels(counts))
    described = materialize(_prefixes(texts, width, percent, levels))

    filled = described.where("n > 0 and id is not null")
    classes = materialize(filled.groupBy("set_a", "set_b", "n").agg(F.min("id").alias("first_id")))
    first = filled.join(classes.select(F.col("first_id").alias("id")).distinct(), "id", "left_semi")
    grams = first.select(F.explode("prefix").alias("gram"), "id", "n")
    leaders = materialize(
        grams.groupBy("gram").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last").drop("last")
    )
    shared = spark.sparkContext.broadcast(tally(leaders.select("gram"), _column("gram")))
    members = materialize(_possible(grams, "gram", shared).join(leaders, "gram").select("leader", "id", "n").distinct())
    cells = _in_cells(members).join(filled.select("id", "n", "parity"), "id")
    cells = materialize(_partnered(cells, percent).distinct())
    wanted = spark.sparkContext.broadcast(tally(cells.select("id"), _column("id")))
    cells = cells.join(_sets(texts, width, wanted), "id").select("leader", "cell", "id", "grams")
    groups = connected_components(materialize(_linked(cells, percent)))

    named = materialize(
        classes.join(groups, classes.first_id == groups.node, "left").select(
            "set_a", "set_b", "n", F.coalesce("component", "first_id").alias("component_id")
        )
    )
    return described.join(named, ["set_a", "set_b", "n"], "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def _joined(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Runs of arrays put together, so that each is worth an array operation."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size > 1 << 18:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of `documents` that share nine tenths of their three-word n-grams."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Of rows that repeat this id with the same words, one stays. Rows without an id belong to
    no group and stay."""
    leads = F.max(F.col("doc_id") == F.col("component_id"))
    found = similar_texts(docs).groupBy("doc_id").agg(leads.alias("leads"), F.count("*").alias("rows"))
    found = materialize(found.where("not leads or doc_id is not null and rows > 1"))
    kept = docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
    repeated = found.where("leads").select("doc_id")
    if repeated.isEmpty():
        return kept
    words = F.regexp_replace(F.trim(F.lower("text")), r"\s+", " ")
    again = docs.join(repeated, "doc_id", "left_semi").withColumn("_words", F.xxhash64(words))
    return kept.union(again.dropDuplicates(["doc_id", "_words"]).select(*docs.columns))
