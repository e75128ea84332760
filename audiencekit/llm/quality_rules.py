"""Quality rules for documents, with verdicts on the hosts they come from.

Every document is measured. A hard rule drops it by itself. The softer rules only count
against its host: a host's failure rate is shrunk towards the rate of all hosts with a beta
prior fitted to them, so a host with few documents is not condemned by one of them. On a
host whose shrunk rate is too high, documents that fail a soft rule go; its clean documents
stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.words import WordHasher, blocks, white_space, windows
from audiencekit.session import materialize

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BLANKS = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
# Hosts whose shrunk failure rate exceeds this lose their failing documents.
HOST_LIMIT = 0.5


def repeated_words(hashes: np.ndarray, width: int = 3) -> int:
    """Words inside runs of `width` words that occur twice or more in the text."""
    if len(hashes) <= width:
        return 0
    runs, _ = windows(hashes, np.array([0, len(hashes)]), width)
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    again = np.zeros(len(hashes) + 1, dtype=np.int64)
    first = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    again[first] += 1
    again[first + width] -= 1
    return int((np.cumsum(again) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure(texts: DataFrame) -> DataFrame:
    """(id, host, measures) of each (id, host, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blank = white_space()
        symbol = np.isin(np.arange(256), [ord(x) for x in SYMBOLS])
        # Every byte but UTF-8's continuation bytes begins a character.
        letter = ~blank & ((np.arange(256) & 0xC0) != 0x80)
        hash_words = WordHasher(blank)
        for batch in batches:
            found: dict[str, list] = {name: [] for name in MEASURES}
            for first, last, data, bounds in blocks(batch["text"]):
                hashes, starts = hash_words(data, bounds)
                found["n_words"].extend(np.diff(starts))
                for name, table in (("word_chars", letter), ("n_symbols", symbol)):
                    found[name].extend(np.diff(np.concatenate(([0], np.cumsum(table[data])))[bounds]))
                found["n_repeat_words"].extend(repeated_words(hashes[a:b]) for a, b in zip(starts[:-1], starts[1:]))
                found["n_dup_lines"].extend(repeated_lines(x or "") for x in batch["text"][first:last].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["host"], *(pa.array(found[name], pa.int64()) for name in MEASURES)], ["id", "host", *MEASURES]
            )

    return texts.mapInArrow(run, "id long, host string, " + ", ".join(f"{name} long" for name in MEASURES))


def beta_prior(mean: float, variance: float) -> tuple[float, float]:
    """Parameters of the beta distribution with these moments; at least one document's weight."""
    spread = mean * (1 - mean)
    weight = spread / variance - 1 if variance > 0 else 1e6
    weight = min(max(weight, 1.0), 1e6)
    return mean * weight, (1 - mean) * weight


def failing_hosts(measured: DataFrame, limit: float = HOST_LIMIT) -> DataFrame:
    """(host, failure_rate) of the hosts whose shrunk failure rate exceeds `limit`."""
    hosts = materialize(
        measured.groupBy("host").agg(F.count("*").alias("docs"), F.sum(F.col("failed").cast("long")).alias("failures"))
    )
    rate = F.col("failures") / F.col("docs")
    total = hosts.agg(F.sum("failures") / F.sum("docs"), F.var_pop(rate)).first()
    a, b = beta_prior(total[0] or 0.0, total[1] or 0.0)
    shrunk = hosts.select("host", ((F.col("failures") + a) / (F.col("docs") + a + b)).alias("failure_rate"))
    return shrunk.where(F.col("failure_rate") > limit)


def judge(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", limit: float = HOST_LIMIT
) -> DataFrame:
    """One row per input row: the id column, its measures, `base_failed`, `soft_failed`,
    the host's `failure_rate` where that is too high, and `kept`.

    Words are runs of characters other than ASCII white space. A null text is measured as
    an empty one and fails. Rows with a null host are judged as one host. Repeated rows are
    judged alike, each counting for its host. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(host_column).cast("string").alias("host"), F.col(text_column).alias("text")
    )
    words = F.col("n_words")
    hard = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * words)
    soft = (
        hard
        | (10 * F.col("n_symbols") > words)
        | (5 * F.col("n_dup_lines") > words)
        | ~F.col("word_chars").between(3 * words, 12 * words)
    )
    measured = materialize(measure(texts).withColumn("base_failed", hard).withColumn("soft_failed", soft))
    bad = materialize(failing_hosts(measured.withColumn("failed", F.col("soft_failed")), limit))
    judged = measured.join(bad.withColumnRenamed("host", "bad_host"), F.col("host").eqNullSafe(F.col("bad_host")), "left")
    kept = ~F.col("base_failed") & ~(F.col("soft_failed") & F.col("failure_rate").isNotNull())
    return judged.select(
        F.col("id").alias(id_column), *MEASURES, "base_failed", "soft_failed", "failure_rate", kept.alias("kept")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every row of `documents`, its `source` taken as the host."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
