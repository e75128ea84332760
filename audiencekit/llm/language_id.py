"""Language of whole texts: the family first, then the language within it.

Texts are described by how often each run of three letter bytes occurs in them. A linear
support vector machine for each family picks the family; inside it, one machine for each
two languages votes. Closely related languages are so told apart by what differs between
them, not by what sets them apart from all others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencekit.llm.words import blocks

# Language families by ISO 639-1 code. A code not listed is a family of its own.
FAMILIES = {
    "germanic": ["da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
}
UNKNOWN = "und"
# Buckets of letter runs.
FEATURES = 1 << 12
# The most texts of one language that the machines are trained on.
TEXTS_PER_LANGUAGE = 500
LETTER = regex.compile(r"\p{L}")


def letter_runs(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first and last row, the bucket of every run of three
    letter bytes, and the row in the block that the run is from.

    Letters are lower-cased; everything else becomes one space."""
    plain = np.zeros(256, dtype=bool)
    plain[0x80:] = plain[ord("a"):ord("z") + 1] = True
    lowered = pa.array([x.lower() if x else "" for x in column.to_pylist()], pa.string())
    for first, last, data, bounds in blocks(lowered):
        letter = plain[data]
        used = letter.copy()
        used[1:] |= letter[:-1]
        at = np.flatnonzero(used)
        rows = np.searchsorted(bounds, at, "right") - 1
        codes = np.where(letter[at], data[at], 0x20).astype(np.uint32)
        if len(codes) < 3:
            yield first, last, np.zeros(0, np.int64), np.zeros(0, np.int64)
            continue
        mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:]) * np.uint32(0xC2B2AE35)
        same = rows[:-2] == rows[2:]
        runs = (mixed >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int64)
        yield first, last, runs[same], rows[:-2][same]


def _examples(texts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and languages of at most `limit` texts of each language."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(batch.num_rows):
                row = batch.slice(start, 1)
                counts = sum(np.bincount(runs, minlength=FEATURES) for _, _, runs, _ in letter_runs(row["text"]))
                yield pa.RecordBatch.from_arrays([row["lang"], pa.array([counts.astype(np.float32).tobytes()], pa.binary())], ["lang", "counts"])

    # A text's place in the order is a hash of its content, so the choice is repeatable.
    order = Window.partitionBy("lang").orderBy("place")
    place = F.xxhash64("text")
    # Copies share a hash, so only different texts count. The share leaves room for an estimate.
    sizes = {row["lang"]: row["size"] for row in texts.groupBy("lang").agg(F.approx_count_distinct(place).alias("size")).collect()}
    near = F.lit(False)
    for lang, size in sizes.items():
        # Twice the share needed, so that few texts are sorted.
        near |= (F.col("lang") == lang) & (F.pmod(place, F.lit(1 << 30)) <= F.lit(int(min(1.0, 2 * limit / max(1, size)) * (1 << 30))))
    distinct = texts.where(near).groupBy("lang", place.alias("place")).agg(F.any_value("text").alias("text"))
    chosen = distinct.withColumn("row", F.row_number().over(order)).where(F.col("row") <= limit)
    rows = chosen.select("lang", "text").mapInArrow(describe, "lang string, counts binary").collect()
    rows.sort(key=lambda row: (row["lang"], row["counts"]))
    counts = np.array([np.frombuffer(row["counts"], np.float32) for row in rows]).reshape(-1, FEATURES)
    return _scaled(counts), np.array([row["lang"] for row in rows])


def _scaled(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def train_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, turns: int = 200) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss.

    Both classes weigh the same, however many texts each has."""
    y = np.where(positive, 1.0, -1.0).astype(x.dtype)
    weight = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(x.dtype)
    centre = x.mean(axis=0)
    scale = 1 / np.sqrt(((x - centre) ** 2).sum(axis=1).mean() + 1e-12)
    z = (x - centre) * scale
    w, b, ahead, ahead_b, momentum = np.zeros(x.shape[1], x.dtype), 0.0, np.zeros(x.shape[1], x.dtype), 0.0, 1.0
    for _ in range(turns):
        gap = np.maximum(0, 1 - y * (z @ ahead + ahead_b)) * weight * y
        new, new_b = ahead - 0.25 * (penalty * ahead - 2 * (gap @ z)), ahead_b + 0.5 * gap.sum()
        following = (1 + math.sqrt(1 + 4 * momentum**2)) / 2
        ahead, ahead_b = new + (momentum - 1) / following * (new - w), new_b + (momentum - 1) / following * (new_b - b)
        w, b, momentum = new, new_b, following
    return w * scale, float(b - (w * scale) @ centre)


class Model:
    """Machines for families and for pairs of languages within each."""

    def __init__(self, x: np.ndarray, langs: np.ndarray, families: dict[str, list[str]] = FAMILIES):
        family_of = {lang: family for family, members in families.items() for lang in members}
        self.families: dict[str, list[str]] = {}
        for lang in sorted(set(langs.tolist())):
            self.families.setdefault(family_of.get(lang, lang), []).append(lang)
        family = np.array([family_of.get(lang, lang) for lang in langs.tolist()])
        machines, self.pairs = [], []
        if len(self.families) > 1:
            machines += [train_machine(x, family == name) for name in self.families]
        for members in self.families.values():
            for one, two in combinations(members, 2):
                rows = (langs == one) | (langs == two)
                machines.append(train_machine(x[rows], langs[rows] == one))
                self.pairs.append((one, two))
        self.weights = np.array([w for w, _ in machines]).reshape(-1, FEATURES)
        self.offsets = np.array([b for _, b in machines])

    def predict(self, margins: np.ndarray) -> tuple[str, float]:
        """Language and certainty (0 to 1) from the margins of all machines."""
        names = list(self.families)
        first = len(names) if len(names) > 1 else 0
        best = int(np.argmax(margins[:first])) if first else 0
        certainty = [(margins[best] - np.delete(margins[:first], best).max()) / 2] if first else []
        members = self.families[names[best]]
        votes = dict.fromkeys(members, 0.0)
        decided = {}
        for (one, two), margin in zip(self.pairs, margins[first:]):
            if one in votes:
                winner = one if margin > 0 else two
                # Votes count first, margins break ties.
                votes[winner] += 1 + 1e-3 * min(1.0, abs(margin))
                decided.setdefault(winner, []).append(abs(margin))
        lang = max(members, key=votes.get)
        certainty += [min(decided[lang])] if lang in decided else []
        return lang, float(1 / (1 + np.exp(-4 * min(certainty, default=10.0))))


def train(labelled: DataFrame, limit: int = TEXTS_PER_LANGUAGE) -> Model | None:
    """Fit a model to (lang, text) rows, at most `limit` of each language; None without any."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    x, langs = _examples(known.select(F.col("lang").cast("string"), "text"), limit)
    return Model(x, langs) if len(langs) else None


def predictor(spark: SparkSession, model: Model | None) -> Callable[[Column], Column]:
    """A function from a text column to a struct of `lang_pred` and `score` (0 to 1).

    A null text, or one without a letter, is `und` with score 0, and so is every text if
    there is no model."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known, found = shared.value, []
        for start in range(0, len(texts), 500):
            rows = texts.slice(start, 500)
            margins = _margins(rows, known) if known else None
            found += [
                known.predict(margins[i]) if known and text and LETTER.search(text) else (UNKNOWN, 0.0)
                for i, text in enumerate(rows.to_pylist())
            ]
        columns = [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # So marked, it is computed once for a row, however often its result is used.
    return predict.asNondeterministic()


def identify(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id column, `lang_pred` and `score`, as `predictor` gives them.

    Only the text is looked at. Ids may be null or repeated; other columns are ignored.
    """
    found = predictor(docs.sparkSession, model)(F.col(text_column)).alias("_found")
    return docs.select(F.col(id_column).cast("long").alias(id_column), found).select(id_column, "_found.lang_pred", "_found.score")


def _margins(column: pa.Array, model: Model) -> np.ndarray:
    """Margin of each machine for each text."""
    out = np.zeros((len(column), len(model.offsets)))
    for first, last, runs, rows in letter_runs(column):
        total = np.maximum(np.bincount(rows, minlength=last - first), 1)
        for k, weights in enumerate(model.weights):
            out[first:last, k] = np.bincount(rows, weights[runs], minlength=last - first) / total
    return out + model.offsets


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of `documents`.

    A quarter of the documents, by a hash of the id, is held out of training to measure
    accuracy on (`held_out`).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out).select("lang", "text"))
    return identify(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and name the language of those that lack one.

    If no document has a language, there is nothing to learn from, and it stays null."""
    found = predictor(spark, train(docs.select("lang", "text")))(F.col("text"))
    known = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("_found", found)
    lang = F.coalesce("lang", F.nullif(F.col("_found.lang_pred"), F.lit(UNKNOWN))).alias("lang")
    return known.select(*(lang if name == "lang" else F.col(name) for name in docs.columns))
