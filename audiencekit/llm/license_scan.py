"""Find licence notices in texts by diagonal voting.

Every pair of neighbouring words of every text is joined to the places where it stands in
the known notices. A match votes for the diagonal (its place in the text less its place in
the notice), so all words of one copy of a notice vote for the same diagonal. Neighbouring
diagonals, which come from words added or left out, are merged. Where a merged span has
enough votes, its matches are followed in order, and a run of them counts if enough of the
notice stands there. One span may hold several such runs.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.words import WordHasher, blocks, lower_ascii, punctuation_and_space, windows
from audiencekit.session import materialize

# Phrases that count only where all their words stand together.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Notices that may be quoted with small changes.
NOTICES = {
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution 4 0 international license": "cc-by",
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is dedicated to the public domain": "public-domain",
}
# Words that may be missing or extra between two parts of one notice.
GAP = 3
# Share of a notice's word pairs that must stand in a span.
COVER = 0.8


def _word_pairs(texts: DataFrame) -> DataFrame:
    """(id, text_key, at, pair) for each two neighbouring words of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_words = WordHasher(punctuation_and_space(), lower_ascii())
        for batch in batches:
            ids, keys = batch["id"], batch["text_key"]
            for first, last, data, bounds in blocks(batch["text"]):
                pairs, begins = windows(*hash_words(data, bounds), 2)
                counts = np.diff(begins)
                rows = np.repeat(np.arange(first, last), counts)
                at = np.arange(len(pairs)) - np.repeat(begins[:-1], counts)
                rows = pa.array(rows)
                columns = [ids.take(rows), keys.take(rows), pa.array(at), pa.array(pairs.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "at", "pair"])

    return texts.mapInArrow(run, "id long, text_key long, at long, pair long")


def _word_counts(texts: DataFrame) -> DataFrame:
    """(id, text_key, n_words) of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hash_words = WordHasher(punctuation_and_space(), lower_ascii())
        for batch in batches:
            counts = [np.diff(hash_words(data, bounds)[1]) for _, _, data, bounds in blocks(batch["text"])]
            columns = [batch["id"], batch["text_key"], pa.array(np.concatenate(counts or [[]]), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "n_words"])

    return texts.mapInArrow(run, "id long, text_key long, n_words long")


def _notice_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(notice, label, exact, pairs, place, pair): where each word pair stands in each notice."""
    hash_words = WordHasher(punctuation_and_space(), lower_ascii())
    rows = []
    for number, (text, label, exact) in enumerate(
        [(*x, True) for x in phrases.items()] + [(*x, False) for x in notices.items()]
    ):
        data = np.frombuffer(text.encode(), np.uint8)
        pairs, _ = windows(*hash_words(data, np.array([0, len(data)])), 2)
        rows += [(number, label, exact, len(pairs), place, int(pair)) for place, pair in enumerate(pairs.view(np.int64))]
    return spark.createDataFrame(rows, "notice int, label string, exact boolean, pairs long, place long, pair long")


class Runs:
    """Runs of a notice's word pairs in a text, found while its matches go by in order.

    A match goes on with the longest run that it can: both places rise, and no more than GAP
    words are missing or extra since the run's last match."""

    def __init__(self, pairs: int):
        self.pairs = pairs
        # Of each recent match: its two places, the run's first word and length, and whether it goes on.
        self.recent: deque[list] = deque()

    def add(self, at: int, place: int) -> Iterator[tuple[int, int, float]]:
        """Take in a match; gives the runs that have ended before it."""
        yield from self.ended(at - GAP - 1)
        best = None
        for run in self.recent:
            if run[0] < at and run[1] < place and abs((at - place) - (run[0] - run[1])) <= GAP and (not best or run[3] >= best[3]):
                best = run
        if best:
            best[4] = True
        self.recent.append([at, place, best[2] if best else at, best[3] + 1 if best else 1, False])

    def ended(self, before: float = float("inf")) -> Iterator[tuple[int, int, float]]:
        """(first word, last word, cover) of complete runs whose last match lies before a word."""
        while self.recent and self.recent[0][0] < before:
            at, _, first, length, goes_on = self.recent.popleft()
            if not goes_on and length >= COVER * self.pairs:
                yield first, at + 1, length / self.pairs


def _verified(matches: DataFrame) -> DataFrame:
    """Runs in `matches` (id, text_key, notice, label, pairs, span, at, place) that hold enough of their notice."""
    keys = ["text_key", "id", "notice", "span"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, runs, found = None, Runs(1), []
        for batch in batches:
            for text_key, own, notice, span, label, pairs, at, place in zip(*(batch[name].to_pylist() for name in [*keys, "label", "pairs", "at", "place"])):
                if (text_key, own, notice, span) != current:
                    found += [(*about, *x) for x in runs.ended()]
                    current, runs, about = (text_key, own, notice, span), Runs(pairs), (own, text_key, label)
                found += [(*about, *x) for x in runs.add(at, place)]
            if found:
                yield _spans(found)
                found = []
        if found := [(*about, *x) for x in runs.ended()] if current else []:
            yield _spans(found)

    ordered = matches.repartition(*keys).sortWithinPartitions(*keys, "at", "place")
    return ordered.mapInArrow(run, "id long, text_key long, label string, first_word long, last_word long, cover double")


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"id": pa.int64(), "text_key": pa.int64(), "label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "cover": pa.float64()}
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds.values())], list(kinds))


def scan(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The licence spans found in `docs`, and the number of words of each row.

    Spans: (id, text_key, label, exact, first_word, last_word, cover), words counted from 0.
    `exact` marks places of a phrase, found only where all its words stand together. Words
    are runs of a-z, 0-9 and characters beyond ASCII, with A-Z lower-cased. A null text has no
    words. `text_key` tells apart different texts that share an id; equal rows give their
    spans once. Phrases and notices need two words or more.
    """
    text = F.col(text_column)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    # As many rows as the notices have words.
    known = F.broadcast(_notice_pairs(docs.sparkSession, phrases, notices))
    about = ["id", "text_key", "notice", "label", "exact", "pairs"]
    votes = (
        _word_pairs(texts).join(known, "pair")
        .withColumn("diagonal", F.col("at") - F.col("place"))
        # Each place of the notice votes once for a diagonal, also where rows repeat.
        .groupBy(*about, "diagonal").agg(F.collect_set("place").alias("places"))
    )
    first, last = F.array_min("places") + F.col("diagonal"), F.array_max("places") + F.col("diagonal") + 1
    votes = materialize(votes.withColumns({"first_word": first, "last_word": last}))
    exact = votes.where("exact and size(places) = pairs").withColumn("cover", F.lit(1.0))
    in_order = Window.partitionBy(*about).orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal", 1).over(in_order) > GAP) | (
        F.col("first_word") - F.lag("last_word", 1).over(in_order) > GAP
    )
    merged = votes.where("not exact").withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("long")).over(in_order))
    # Few spans have the votes for a notice; only their matches are followed.
    total = F.sum(F.size("places")).over(Window.partitionBy(*about, "span"))
    likely = merged.withColumn("votes", total).where(F.col("votes") >= COVER * F.col("pairs"))
    matches = likely.select(*about, "span", "diagonal", F.explode("places").alias("place")).withColumn("at", F.col("diagonal") + F.col("place"))
    columns = ["id", "text_key", "label", "exact", "first_word", "last_word", "cover"]
    verified = _verified(matches).withColumn("exact", F.lit(False))
    return exact.select(columns).union(verified.select(columns)), _word_counts(texts)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every row of `documents`.

    Returns doc_id, n_words, the number of phrase places (`n_base`) with their smallest and
    largest start, the labels of phrases and of all spans, and the best cover as `score`.
    """
    spans, words = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    exact = F.col("exact")

    def labels(which):
        return F.array_join(F.sort_array(F.collect_set(which)), ",")

    found = spans.groupBy("id", "text_key").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        labels(F.when(exact, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("cover").alias("score"),
    ).withColumnsRenamed({"id": "found_id", "text_key": "found_key"})
    same = (F.col("text_key") == F.col("found_key")) & F.col("id").eqNullSafe(F.col("found_id"))
    return words.join(found, same, "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
