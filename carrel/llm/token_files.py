"""Write documents as flat token files, and read them back by memory mapping.

A folder of token files holds, for each part, three plain arrays:

- ``NAME.tokens``: the ids of its documents one after another, as little-endian
  unsigned numbers of 16 bits, or 32 where the vocabulary needs them;
- ``NAME.offsets``: for each document, and for the end, its place there as an
  unsigned 64-bit number;
- ``NAME.documents``: the doc_ids as signed 64-bit numbers.

The Parquet table ``parts`` beside them lists the parts in order with their
bases: how many documents and tokens lie in the parts before. Only files that
it names belong to the data; a task that had to be repeated may leave others.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carrel.llm.bpe import Encoder
from carrel.llm.storage import mounted
from carrel.llm.textscan import bound_batches

#: Stands for a missing doc_id; no document may carry it.
NO_ID = -(1 << 63)
KINDS = {"tokens": None, "offsets": np.dtype("<u8"), "documents": np.dtype("<i8")}


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0) -> None:
    """Encode all of ``docs (doc_id, text)`` into token files in ``folder``, in ascending doc_id order.

    ``vocabulary`` is a file of ``tokenizers``. Each document's ids are followed
    by ``end_id``. The folder must be new, and mounted at the same path on all
    workers, as memory mapping needs it anyway.

    doc_id is a whole number. Documents without one come first; those that
    share one follow each other, ordered by a hash of their texts. A null text is empty
    and has only the end id. Other columns are ignored. Without documents there are no parts.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("tie"), "text")
    written = (rows.repartitionByRange(parts, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
               .mapInArrow(_write(vocabulary, mounted(folder), end_id),
                           "part int, name string, width int, documents bigint, tokens bigint"))
    written.write.parquet(f"{folder}/written")
    # One row for each part, so this window is as small as the number of partitions.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("documents", "tokens")]
    spark.read.parquet(f"{folder}/written").select("*", *bases).coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str, keep_ids: bool = False) -> DataFrame:
    """One row per document of the token files in ``folder``, read by memory mapping.

    Returns doc_id, start (the ids of all documents before it), n_tokens (with
    the end id), ids_crc32 (of its ids as little-endian unsigned 32-bit
    numbers), and with ``keep_ids`` also its ids.
    """
    parts = spark.read.parquet(f"{folder}/parts")
    n = parts.agg(F.coalesce(F.max("part") + 1, F.lit(0))).first()[0]
    ids = ", ids array<bigint>" if keep_ids else ""
    # One task for each part.
    return (spark.range(0, n, 1, max(n, 1)).join(F.broadcast(parts), F.col("id") == F.col("part"))
            .select("name", "width", "tokens_before")
            .mapInArrow(_read(mounted(folder), keep_ids),
                        f"doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint{ids}"))


def open_part(folder: str, name: str, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The memory-mapped tokens, offsets and doc_ids of one part."""
    types = KINDS | {"tokens": np.dtype(f"<u{width}")}
    return tuple(np.memmap(os.path.join(folder, f"{name}.{kind}"), of, "r") for kind, of in types.items())


def _write(vocabulary: str, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(vocabulary), TaskContext.get().partitionId()
        width = 2 if max(encoder.size - 1, end_id) < 1 << 16 else 4
        name = f"{part:06d}-{uuid.uuid4().hex}"
        end, documents, tokens = np.array([end_id], f"<u{width}"), 0, 0
        files = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            if not files:
                os.makedirs(folder, exist_ok=True)
                files = {kind: open(os.path.join(folder, f"{name}.{kind}"), "xb") for kind in KINDS}
                files["offsets"].write(np.zeros(1, "<u8"))
            sizes = []
            for ids in encoder.encode(batch["text"].fill_null("").to_pylist()):
                files["tokens"].write(ids.astype(end.dtype))
                files["tokens"].write(end)
                sizes.append(len(ids) + 1)
            files["offsets"].write((tokens + np.cumsum(sizes)).astype("<u8"))
            files["documents"].write(batch["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8"))
            documents, tokens = documents + len(sizes), tokens + sum(sizes)
        for file in files.values():
            file.flush()
            os.fsync(file.fileno())
            file.close()
        if files:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "name": [name], "width": pa.array([width], pa.int32()),
                "documents": [documents], "tokens": [tokens]})
    return run


def _read(folder: str, keep_ids: bool, rows: int = 10_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                tokens, offsets, documents = open_part(folder, part["name"], part["width"])
                for first in range(0, len(documents), rows):
                    at = offsets[first:first + rows + 1].astype(np.int64)
                    owner = documents[first:first + rows]
                    ids = [tokens[a:b] for a, b in zip(at[:-1], at[1:])]
                    columns = [pa.array(owner, mask=owner == NO_ID), pa.array(at[:-1] + part["tokens_before"]),
                               pa.array(np.diff(at)), pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64())]
                    if keep_ids:
                        columns.append(pa.array([x.astype(np.int64) for x in ids], pa.list_(pa.int64())))
                    yield pa.RecordBatch.from_arrays(
                        columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])
    return run
