"""Pack tokenised documents into training sequences of a fixed length.

Which documents share a sequence depends only on their lengths, and there are
no more lengths than tokens in a sequence. So the packing is planned on the
histogram of lengths, which stays this small for any corpus: each step designs
one sequence and repeats it as often as the counts allow. Documents then find
their place by their number among those of their length. They are neither
sorted nor gathered.

One sequence is designed best-two-fit: take the longest length left, fill up
greedily, then replace the smallest part by two others that together leave
less of the enlarged gap, as long as that gains anything.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carrel.llm.bpe import Encoder
from carrel.llm.storage import stored
from carrel.llm.textscan import bound_batches

SEGMENTS = "length int, first_rank bigint, each bigint, times bigint, first_sequence bigint, place bigint"


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2,
                   keep_ids: bool = False) -> DataFrame:
    """Place all of ``docs (doc_id, text)`` in sequences of at most ``capacity`` tokens.

    Each text is encoded with the vocabulary file of ``tokenizers`` (which every
    worker must be able to read), followed by ``end_id``. Only longer documents are cut, into
    pieces of ``capacity`` of which the first holds what is left over.

    Returns one row per piece: doc_id, piece (from 0), start (the document's
    tokens before it), length, ids_crc32 (of its ids as little-endian 32-bit
    numbers), sequence_id and offset (its place there, without gaps from 0);
    with ``keep_ids`` also its ids, for :func:`join_sequences`. A null text is
    empty and takes one token. Repeated or null doc_ids are rows of their own;
    other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    ids = ", ids array<int>" if keep_ids else ""
    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        _pieces(vocabulary, capacity, end_id, keep_ids),
        f"doc_id {id_type}, piece int, start bigint, length int, ids_crc32 bigint, task int, rank bigint{ids}"),
        "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # At most one row for each length.
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(plan_sequences(histogram, capacity), SEGMENTS)
    ranked = pieces.join(bases, ["task", "length"]).withColumn("rank", F.col("rank") + F.col("base"))
    nth = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), "length")
            .where((nth >= 0) & (nth < F.col("each") * F.col("times")))
            .select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32",
                    (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"),
                    *(["ids"] if keep_ids else [])))


def join_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from the result of packing with ``keep_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids", "doc_id")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")))


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple]:
    """Divide pieces, given as counts by length, among sequences.

    Each row of the result places the pieces of one length that are numbered
    from ``first_rank``: ``each`` of them, side by side from ``place``, in each
    of ``times`` sequences from ``first_sequence``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    taken, rows, sequence = np.zeros_like(left), [], 0
    while left.any():
        uses = Counter(_design(left.copy(), capacity))
        times = int(min(left[length] // n for length, n in uses.items()))
        place = 0
        for length, n in uses.items():
            rows.append((int(length), int(taken[length]), n, times, sequence, place))
            taken[length] += n * times
            left[length] -= n * times
            place += n * int(length)
        sequence += times
    return rows


def _design(left: np.ndarray, capacity: int) -> list[int]:
    """The lengths of one well-filled sequence; takes them from ``left``."""
    lengths, gap = [], capacity
    while len(fit := np.flatnonzero(left[:gap + 1])):
        lengths.append(int(fit[-1]))
        left[fit[-1]] -= 1
        gap -= lengths[-1]
    while gap and len(lengths) > 1:
        smallest = min(lengths)
        room = gap + smallest
        free = np.flatnonzero(left[:room])
        if not len(free):
            break
        # For each first length, the largest second one that still fits beside it.
        second = np.searchsorted(free, room - free, "right") - 1
        twice = (second >= 0) & (free[second] == free) & (left[free] < 2)
        second -= twice
        sums = np.where(second >= 0, free + free[np.maximum(second, 0)], 0)
        best = int(np.argmax(sums))
        if sums[best] <= smallest:
            break
        lengths.remove(smallest)
        left[smallest] += 1
        for length in (free[best], free[second[best]]):
            lengths.append(int(length))
            left[length] -= 1
        gap = room - int(sums[best])
    return lengths


def _pieces(vocabulary: str, capacity: int, end_id: int, keep_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = Encoder(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4")
        for batch in batches:
            owner, rows, kept = [], [], []
            for i, ids in enumerate(encoder.encode(batch["text"].fill_null("").to_pylist())):
                ids = np.concatenate([ids, end])
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    owner.append(i)
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b]), task, seen[b - a]))
                    seen[b - a] += 1
                    if keep_ids:
                        kept.append(ids[a:b].view("<i4"))
            if rows:
                columns = [batch["doc_id"].take(pa.array(owner)), *map(pa.array, zip(*rows))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"]
                types = [None, pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
                columns = [c if t is None else c.cast(t) for c, t in zip(columns, types)]
                if keep_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return run
