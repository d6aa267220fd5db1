"""Token files: an exact round trip, compared with the tokenizer itself."""

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from carrel.llm.token_files import open_part, read_token_files, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id bigint, text string, start string"


def test_files_hold_every_token_in_order(spark, scratch_dir):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    # Made up to hold odd white space and the string of a special token.
    texts = [None, "", "plain words", "!", " " * 200_000, "\n" * 200_000 + "x", "é 日本 😀", "a <|endoftext|> b", "x" * 50_000] + [
        f"document {i} " * (i % 7) for i in range(60)]
    rows = [(i * 3, text, "x") for i, text in enumerate(texts)]
    folder = os.path.join(scratch_dir, "tokens")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(7), VOCABULARY, folder)
    got = sorted(read_token_files(spark, folder, keep_ids=True).collect())
    start = 0
    for (doc_id, text, _), row in zip(rows, got, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert row == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)
    # The files alone, without Spark.
    parts = sorted(pq.read_table(os.path.join(folder, "parts")).to_pylist(), key=lambda p: p["part"])
    opened = [open_part(folder, p["name"], p["width"]) for p in parts]
    assert np.concatenate([tokens for tokens, _, _ in opened]).tolist() == [i for row in got for i in row.ids]
    assert [p["tokens_before"] for p in parts] == np.cumsum([0] + [len(t) for t, _, _ in opened])[:-1].tolist()


def test_missing_and_repeated_ids(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tokens")
    write_token_files(spark.createDataFrame([(2, "a", ""), (None, "b", ""), (2, "a", ""), (2, None, "")], SCHEMA), VOCABULARY, folder)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 2, 2, 2] and sorted(r.n_tokens for r in got) == [1, 2, 2, 2]


def test_no_documents_and_folders_out_of_reach(spark, scratch_dir):
    none = spark.createDataFrame([], SCHEMA)
    write_token_files(none, VOCABULARY, os.path.join(scratch_dir, "tokens"))
    assert read_token_files(spark, os.path.join(scratch_dir, "tokens")).collect() == []
    with pytest.raises(ValueError):
        write_token_files(none, VOCABULARY, "s3a://bucket/tokens")
