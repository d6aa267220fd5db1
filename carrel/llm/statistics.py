"""Counts that describe a text's form, for rules and classifiers of text quality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.llm.textscan import SPACE, VALUES_AS_WRITTEN, Block, blocks, bound_batches, mix, windows

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_upper", "n_letters", "n_digits", "n_marks", "n_exclaims"]
FEATURES = ["log_words", "log_word_length", "symbols", "dup_lines", "repeats",
            "distinct", "capitals", "digits", "marks", "exclaims"]


def _among(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SYMBOLS, _MARKS, _EXCLAIMS = _among("#*$%&|<>"), _among(".,;:"), _among("!?")
_UPPER, _DIGITS = _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _among("0123456789")
_LETTERS = _UPPER | _among("abcdefghijklmnopqrstuvwxyz")
_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def count_form(docs: DataFrame) -> DataFrame:
    """Count the form of every whole text of ``docs (doc_id, text)``: doc_id and ``COUNTS``.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line; ``n_repeat_words``
    words that lie in a three-word window found twice or more in the text. A
    null text counts as empty.
    """
    bound_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch["text"], VALUES_AS_WRITTEN):
                counts = form_counts(block)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, block.n), *(pa.array(counts[c], pa.int64()) for c in COUNTS)],
                    ["doc_id", *COUNTS])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _repeated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values have an equal one in the same text, and which an equal one before."""
    _, first, inverse, counts = np.unique(values ^ mix(owner.astype(np.uint64) + np.uint64(1)),
                                          return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(values), bool)
    later[first] = False
    return counts[inverse] > 1, later


def form_counts(block: Block) -> dict[str, np.ndarray]:
    """``COUNTS`` for each text of a block."""
    data, texts = block.data, np.arange(block.n)
    starts, ends, first = block.words()
    n_words = np.diff(first)
    hashed = block.hashes(starts, ends)
    _, known = _repeated(hashed, np.repeat(texts, n_words))

    triples, begin = windows(hashed, first, 3)
    sizes = np.diff(begin)
    again, _ = _repeated(triples, np.repeat(texts, sizes))
    at = (np.arange(len(triples)) + np.repeat(first[:-1] - begin[:-1], sizes))[again]
    covered = np.zeros(len(hashed) + 2, bool)
    for k in range(3):
        covered[at + k] = True

    line_starts, line_ends = block.runs(data != 10)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(ends, line_starts, "right")
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    n_lines = block.within(line_starts)
    _, same_line = _repeated(block.hashes(line_starts, line_ends), np.repeat(texts, n_lines))
    return {
        "n_words": n_words,
        "word_chars": block.count(_CHARACTER[data] & ~SPACE[data]),
        "n_symbols": block.count(_SYMBOLS[data]),
        "n_dup_lines": block.within(line_starts[same_line]),
        "n_repeat_words": block.within(starts[covered[:len(starts)]]),
        "n_lines": n_lines,
        "n_distinct_words": block.within(starts[~known]),
        "n_upper": block.count(_UPPER[data]),
        "n_letters": block.count(_LETTERS[data]),
        "n_digits": block.count(_DIGITS[data]),
        "n_marks": block.count(_MARKS[data]),
        "n_exclaims": block.count(_EXCLAIMS[data]),
    }


def form_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """``FEATURES`` of each text: the counts as rates that do not grow with its length."""
    c = {name: np.asarray(values, np.float64) for name, values in counts.items()}
    words, lines = np.maximum(c["n_words"], 1), np.maximum(c["n_lines"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]),
        np.log1p(c["word_chars"] / words),
        np.log1p(c["n_symbols"] / words * 10),
        np.sqrt(c["n_dup_lines"] / lines),
        np.sqrt(c["n_repeat_words"] / words),
        c["n_distinct_words"] / words,
        np.sqrt(c["n_upper"] / np.maximum(c["n_letters"], 1)),
        np.sqrt(c["n_digits"] / np.maximum(c["word_chars"], 1)),
        np.log1p(c["n_marks"] / words * 10),
        np.log1p(c["n_exclaims"] / words * 10),
    ])


def sample_rows(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, the same ones each time; all if it has no more."""
    share = min(1.0, rows / max(df.count(), 1))
    return df.where(F.pmod(F.xxhash64(F.lit(17), "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
