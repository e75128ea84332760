"""Byte-level BPE token ids of whole texts, and the way back, with a local rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# How texts are split before merging: English contractions, then words, numbers and other
# characters with the space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters encoded at once; a longer text is cut where no match can cross.
PART_CHARS = 50_000
# A space after something other than white space always begins a new match.
SAFE_CUT = regex.compile(r"(?<=\S)(?= )")


def load_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a text into parts of about `size` characters whose tokens add up to the text's."""
    begin = 0
    while len(text) - begin > size:
        cut = SAFE_CUT.search(text, begin + size)
        if not cut:
            break
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


class Codec:
    """Encodes texts and decodes ids. Control strings in texts are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.array(self.encoding.encode_ordinary(part), dtype="<u4") for part in parts(text)])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.encoding.decode_bytes(ids.tolist())


def encode_texts(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id column and `tokens`, its ids as little-endian 32-bit integers.

    The driver reads the rank file; tasks get its content. A null or empty text has no
    tokens. Ids may be null or repeated. Other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(rank_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                tokens = [codec.encode(text or "").tobytes() for text in rows["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["id"], pa.array(tokens, pa.binary())], ["id", "tokens"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, "id long, tokens binary").withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add `decoded`, the bytes that `tokens` stand for; null stays null."""
    ranks = encoded.sparkSession.sparkContext.broadcast(load_ranks(rank_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks.value)
        for batch in batches:
            ids = batch["tokens"].to_pylist()
            decoded = [None if x is None else codec.decode(np.frombuffer(x, dtype="<u4")) for x in ids]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    return encoded.mapInArrow(run, schema)


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of their decoded bytes."""
    decoded = decode_tokens(encode_texts(docs, rank_path), rank_path)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("tokens") / 4).alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """`token_digests` of every row of `documents`; the rank file's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), path)
