"""Small document tables for the tests of corpus operators. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, n long, gram string, host string, secrets string"
WORDS = [f"{a}{b}{c}" for a in ("ka", "to", "mi", "Ru") for b in ("lo", "né", "sa") for c in ("r", "st", "nd", "")]


def text(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(words))


def changed(original: str, seed: int, words: int) -> str:
    """A copy of a text with some of its words replaced."""
    chosen, out = random.Random(seed), original.split(" ")
    for i in chosen.sample(range(len(out)), words):
        out[i] = f"x{chosen.randrange(10**6)}"
    return " ".join(out)


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents (doc_id, text, ...) with more columns, whose names the operators use themselves."""
    width = len(SCHEMA.split(", "))
    return spark.createDataFrame([(*row, *([None] * (width - len(row)))) for row in rows], SCHEMA)


def odd_texts() -> list[tuple]:
    """Null, empty and blank texts, control characters, one long text, repeated rows and null ids."""
    long_text = text(5, 30_000)
    return [
        (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, "one two"), (6, "a\x00b   c d"), (7, "ßÄé 漢字 🙂"), (8, "x" * 70_000),
        (9, long_text), (10, long_text), (11, long_text + " end"), (12, "one two"), (12, "one two"), (None, "one two"), (None, None),
    ]
