"""The whole pipeline over a small table of made-up documents."""

from __future__ import annotations

import os

import numpy as np
import tiktoken

import corpus_pipeline
from audiencekit.llm import byte_bpe
from tests.llm.rows import changed, odd_texts, table, text


def test_documents_come_out_clean_once_and_encoded(spark, tmp_path):
    # The password is made up for this test.
    rows = [(100 + i, text(i, 120), "en", f"web{i % 3}", 1) for i in range(40)]
    rows += [(200 + i, changed(text(i, 120), i, 2), "en", "web1", 1) for i in range(10)]
    rows += [(300, text(50, 90) + " password=hunter2222 " + text(51, 30), "en", "web2", 1), rows[0], rows[0]]
    odd = [row for row in odd_texts() if row[0] not in (8, 9, 10, 11)]
    table(spark, rows + odd).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    encoding = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    texts = {row.doc_id: encoding.decode(np.frombuffer(row.tokens, "<u4").tolist()) for row in found}
    # Near copies, rows without letters and repeated rows are gone; every other document is there.
    assert set(texts) == {*range(100, 140), 300, 4, 5, 6, 7, None}
    assert {i: texts[i] for i in range(100, 140)} == {i: value for i, value, *_ in rows[:40]}
    assert "hunter" not in texts[300] and "[SECRET]" in texts[300]
