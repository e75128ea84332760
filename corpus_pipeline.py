"""A raw document table made ready for training, stage by stage.

Each stage takes the documents its predecessor kept, written to the shared folder and read
again: drop texts without a language, keep one of each group of near copies, replace
secrets, repeat and drop documents until sources have their target weights, and encode.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from audiencekit.llm.byte_bpe import RANK_FILE, encode_texts
from audiencekit.llm.jaccard_join import keep_one_of_each_group
from audiencekit.llm.language_id import keep_known_languages
from audiencekit.llm.secret_scan import redact_secrets
from audiencekit.llm.source_mix import mix_sources
from audiencekit.session import materialize


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the rank file in the folder TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-copy removal", keep_one_of_each_group),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table below `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
