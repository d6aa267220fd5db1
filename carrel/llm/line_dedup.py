"""Drop lines that many documents repeat, keeping them in one document.

Lines are compared by hashes. Hashes that enough documents hold are
range-partitioned with the document and the position as a secondary sort, and
a running scan streams each one's first occurrence: that of the largest
doc_id, which keeps its lines. A very common line is split over partitions by
its documents. What comes back is one sparse bitmap per document, not text;
texts are shuffled once, when the bitmaps are applied to them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.storage import Scratch, stored
from carrel.operators.scan import Running, running

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return (F.when(F.length(bare) == F.octet_length(bare), F.lower(bare))
            .otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)))


def repeated_lines(docs: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Which lines each text of ``docs (doc_id, text)`` loses, as sparse bitmaps.

    Returns row_key (a hash of doc_id and text) and dropped, a map from n to
    the bits of lines 64n to 64n + 63, for the rows that lose any.
    """
    lines = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                        F.posexplode(F.split("text", "\n")).alias("position", "line"))
    bare = lines.select("doc_id", "row_key", "position", line_key(F.col("line")).alias("bare"))
    with Scratch() as scratch:
        found = stored(bare.where(F.length("bare") >= min_length).select(
            "doc_id", "row_key", "position",
            F.struct(F.xxhash64("bare").alias("a"), F.xxhash64(F.lit(1), "bare").alias("b")).alias("key")), "lines", scratch)
        common = (found.groupBy("key").agg(F.count_distinct("doc_id").alias("n"))
                  .where(F.col("n") >= min_documents).select("key"))
        first = running(found.join(common, "key"), "key", [F.desc("doc_id"), "position"],
                        [Running("largest", "max", F.col("doc_id"), inclusive=True)])
    bit = F.expr("shiftleft(1L, position % 64)")
    return (first.where(~F.col("doc_id").eqNullSafe(F.col("largest")))
            .groupBy("row_key", F.expr("position DIV 64").cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
            .groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")))


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_documents: int = 5) -> DataFrame:
    """Rewrite the texts of ``docs`` without lines that many documents repeat.

    A line whose key (see :func:`line_key`) has at least ``min_length``
    characters and occurs in at least ``min_documents`` documents stays only
    in the largest doc_id that holds it, there as often as it occurs. Returns
    a struct ``row`` of all columns with the new text, n_lines (before) and
    n_dropped.

    A null or empty text is one empty line, and comes back empty. Rows that
    share a doc_id count as one document. A row without doc_id counts as none
    and loses the lines that others repeat.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    lines = F.split("row.text", "\n")
    lost = repeated_lines(docs.select("doc_id", "text"), min_length, min_documents)
    word = lambda i: F.coalesce(F.element_at("dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("bigint"))
    kept = F.array_join(F.filter(lines, lambda line, i: F.getbit(word(i), i % 64) == 0), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(kept)
    newlines = F.length("row.text") - F.length(F.replace(F.col("row.text"), F.lit("\n"), F.lit("")))
    return rows.join(lost, "row_key", "left").select(
        F.col("row").withField("text", F.coalesce(text, F.lit(""))).alias("row"),
        (F.coalesce(newlines, F.lit(0)) + 1).cast("bigint").alias("n_lines"),
        F.coalesce(F.aggregate(F.map_values("dropped"), F.lit(0).cast("bigint"), lambda n, bits: n + F.bit_count(bits)),
                   F.lit(0)).cast("bigint").alias("n_dropped"))
