"""Score texts for toxicity with boosted trees over dense features.

Features are lexicon densities, how close second-person words stand to
lexicon words, capitals, punctuation and obfuscated spellings. One lexicon is
given; the other is learned from the labelled texts, because insults differ by
language and community. It holds words and word beginnings that are so much
more frequent in toxic texts that chance does not explain it.

Learned terms fit the texts they come from too well. So labelled texts are
halved: features of each half use the other half's lexicon. The same halves
give the unseen scores from which the isotonic calibration is fitted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.llm.boosting import fit_isotonic, fit_trees
from carrel.llm.statistics import sample_rows
from carrel.llm.storage import Scratch, stored
from carrel.llm.textscan import SPACE, VALUES_LOWER, Block, blocks, bound_batches, windows

#: Common insults.
INSULTS = ["idiot", "moron", "stupid", "dumb", "loser", "pathetic", "worthless", "disgusting", "scum", "trash",
           "clown", "fool", "imbécile", "débile", "connard", "salaud", "ordure", "trottel", "dummkopf", "arschloch",
           "abschaum", "versager", "idiota", "imbécil", "estúpido", "basura", "payaso", "asqueroso"]
#: Second-person pronouns.
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "tu", "toi", "te", "vous", "votre", "du", "dich",
                 "dir", "dein", "deine", "euch", "tú", "ti", "usted", "vosotros", "ustedes"]
PREFIXES = (4, 5, 6)
FEATURES = ["log_words", "given", "given_share", "learned", "learned_share", "near_you", "you_share",
            "capitals", "exclaims", "marks", "obfuscated"]

_WORDS = re.compile(r"[^\W\d_]+").findall
_byte = np.arange(256)
_LETTER = ((_byte | 32) >= 97) & ((_byte | 32) <= 122) | (_byte >= 128)
_UPPER = (_byte >= 65) & (_byte <= 90)
_MASK = np.isin(_byte, list(b"0123456789@$*!#%"))


class Terms:
    """Finds words that equal a term, or begin with one that ends in ``*``."""

    def __init__(self, terms: list[str]):
        self._by_length: dict[tuple[bool, int], np.ndarray] = {}
        groups: dict[tuple[bool, int], list[bytes]] = {}
        for term in terms:
            raw = term.rstrip("*").encode()
            groups.setdefault((term.endswith("*"), len(raw)), []).append(raw)
        for (begins, length), found in groups.items():
            block = Block(np.frombuffer(b"".join(found), np.uint8), np.array([0]), VALUES_LOWER)
            at = np.arange(0, len(found) * length, length)
            hashes = np.sort(block.hashes(at, at + length))
            quick = np.zeros(1 << 16, bool)
            quick[hashes >> np.uint64(48)] = True
            self._by_length[begins, length] = (hashes, quick)

    def among(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hit = np.zeros(len(starts), bool)
        for (begins, length), (hashes, quick) in self._by_length.items():
            rows = np.flatnonzero(ends - starts > length if begins else ends - starts == length)
            found = block.hashes(starts[rows], starts[rows] + length)
            maybe = quick[found >> np.uint64(48)]
            rows, found = rows[maybe], found[maybe]
            place = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            hit[rows[hashes[place] == found]] = True
        return hit


_GIVEN, _YOU = Terms(INSULTS), Terms(SECOND_PERSON)


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to letters; typographic marks outside ASCII do not.

    Such marks are U+0080 to U+00BF (``«``, ``¿``, no-break space), U+2000 to
    U+207F (curly quotes, dashes, ellipsis) and U+3000 to U+303F.
    """
    inside = _LETTER[data]
    two = np.flatnonzero(data == 0xC2)
    three = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] >> 1 == 0x40) | (data[:-2] == 0xE3) & (data[1:-1] == 0x80))
    for at in (two, two + 1, three, three + 1, three + 2):
        inside[at] = False
    return inside


def _with_small_accents(block: Block) -> Block:
    """The block with the capitals from U+00C0 to U+00DE made small, 32 places further on."""
    data = block.data
    second = 1 + np.flatnonzero((data[:-1] == 0xC3) & (data[1:] <= 0x9E) & (data[1:] != 0x97))
    if not len(second):
        return block
    data = data.copy()
    data[second] += 32
    return Block(data, block.offsets)


def toxic_features(block: Block, learned: Terms) -> np.ndarray:
    """``FEATURES`` of each text of a lower-cased block."""
    capitals = block.count(_UPPER[block.data])
    block = _with_small_accents(block)
    data = block.data
    letters = _letters(data)
    starts, ends = block.runs(letters)
    first = np.searchsorted(starts, block.offsets)
    n_words = np.maximum(np.diff(first), 1)
    given = _GIVEN.among(block, starts, ends)
    hits = learned.among(block, starts, ends)
    you = np.flatnonzero(_YOU.among(block, starts, ends))
    insults = np.flatnonzero(given | hits)
    near = np.zeros(len(insults), bool)
    if len(you) and len(insults):
        text = np.searchsorted(first, np.arange(len(starts)), "right")
        after = np.searchsorted(you, insults)
        for other in (you[np.minimum(after, len(you) - 1)], you[np.maximum(after - 1, 0)]):
            near |= (np.abs(other - insults) <= 5) & (text[other] == text[insults])
    hidden = np.zeros(len(data), bool)
    hidden[1:-1] = letters[:-2] & _MASK[data][1:-1] & letters[2:]
    count = lambda words: block.within(starts[words])
    size = np.maximum(np.diff(block.offsets), 1)
    return np.column_stack([
        np.log1p(n_words), count(np.flatnonzero(given)), count(np.flatnonzero(given)) / n_words,
        count(np.flatnonzero(hits)), count(np.flatnonzero(hits)) / n_words,
        count(insults[near]) / n_words, count(you) / n_words,
        capitals / size, block.count((data == 33) | (data == 63)) / n_words,
        block.count(~letters & ~SPACE[data]) / size, block.count(hidden) / n_words]).astype(np.float64)


def learn_terms(texts: DataFrame) -> tuple[list[str], list[str], list[str]]:
    """Terms that mark toxic texts, from ``texts (text, toxic, half)``.

    Returns the lexicon of half 0, of half 1 and of both. Near copies would count one text's words many times;
    of texts with the same smallest hash over their word triples, one counts.
    """
    kept = texts.mapInArrow(_terms, "toxic int, half bigint, mark bigint, terms array<string>").dropDuplicates(
        ["mark", "toxic"])
    totals = {(r["toxic"], r["half"]): r["n"] for r in
              kept.groupBy("toxic", "half").agg(F.count("*").alias("n")).collect()}
    n = {(t, h): totals.get((t, h), 0) for t in (0, 1) for h in (0, 1)}
    counts = (kept.select("toxic", "half", F.explode("terms").alias("term")).groupBy("term")
              .agg(*(F.count_if((F.col("toxic") == t) & (F.col("half") == h)).alias(f"n{t}{h}") for t, h in n)))
    lexicons = []
    for halves in ((0,), (1,), (0, 1)):
        toxic, clean = (sum(n[t, h] for h in halves) for t in (1, 0))
        if not toxic or not clean:
            lexicons.append([])
            continue
        a, b = (sum((F.col(f"n{t}{h}") for h in halves), F.lit(0)).cast("double") for t in (1, 0))
        share = toxic / (toxic + clean)
        surprise = 2 * (a * F.log(F.greatest(a, F.lit(1.0)) / ((a + b) * share))
                        + b * F.log(F.greatest(b, F.lit(1.0)) / ((a + b) * (1 - share))))
        # Of so many terms, none is expected to pass this by chance.
        least = 2 * math.log(max(1000 * (toxic + clean) ** 0.5, 2)) - 4
        found = counts.where((a >= 2) & (a / toxic > 10 * b / clean)).select("term", surprise.alias("surprise"))
        lexicons.append([r["term"] for r in found.where(F.col("surprise") > least)
                        .orderBy("term").collect()])
    return tuple(lexicons)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words and word beginnings, and the smallest hash of its word triples."""
    for batch in batches:
        for row, block in blocks(batch["text"]):
            starts, ends, first = block.words()
            triples, begin = windows(block.hashes(starts, ends), first, 3)
            marks, terms = [], []
            for i, text in enumerate(batch["text"].slice(row, block.n).to_pylist()):
                words = set(_WORDS(text.lower()))
                terms.append([*words, *{f"{w[:k]}*" for k in PREFIXES for w in words if len(w) > k}])
                own = triples[begin[i]:begin[i + 1]]
                marks.append(int(own.min().view(np.int64)) if len(own) else zlib.crc32(text.lower().encode()))
            part = batch.slice(row, block.n)
            yield pa.RecordBatch.from_arrays(
                [part["toxic"].cast(pa.int32()), part["half"], pa.array(marks, pa.int64()), pa.array(terms, pa.list_(pa.string()))],
                ["toxic", "half", "mark", "terms"])


Scorer = Callable[[Block], np.ndarray]


def fit_scorer(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> Scorer:
    """Learn to score blocks of texts from about ``sample`` of ``labels (doc_id, toxic)``.

    Null labels and labels without a document teach nothing. Without examples
    of both kinds, texts with a given insult score 1 and others 0.
    """
    bound_batches(docs.sparkSession)
    with Scratch() as scratch:
        # At most about ``sample`` ids are broadcast.
        examples = F.broadcast(sample_rows(
            labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic"), sample))
        texts = stored(docs.select("doc_id", "text").where("text IS NOT NULL").join(examples, "doc_id").select(
            "text", "toxic", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half")), "examples", scratch)
        lexicons = [Terms(terms) for terms in learn_terms(texts)]

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, block in blocks(batch["text"]):
                    half = batch["half"].slice(row, block.n).to_numpy()
                    x = np.where(half[:, None] == 0, toxic_features(block, lexicons[1]), toxic_features(block, lexicons[0]))
                    yield pa.RecordBatch.from_arrays(
                        [batch["toxic"].slice(row, block.n).cast(pa.int64()), pa.array(half), *map(pa.array, x.T)],
                        ["toxic", "half", *FEATURES])

        known = texts.mapInArrow(features, "toxic bigint, half bigint, "
                                 + ", ".join(f"{f} double" for f in FEATURES)).toPandas()
    known = known.sort_values(list(known.columns))
    x, y, half = known[FEATURES].to_numpy(), known["toxic"].to_numpy(np.float64), known["half"].to_numpy()
    if not 0 < y.sum() < len(y):
        return lambda block: (toxic_features(block, lexicons[2])[:, 1] > 0).astype(np.float64)
    unseen = np.zeros(len(y))
    for h in (0, 1):
        unseen[half == h] = fit_trees(x[half != h], y[half != h]).margin(x[half == h])
    trees, points = fit_trees(x, y), fit_isotonic(unseen, y)
    return lambda block: np.interp(trees.margin(toxic_features(block, lexicons[2])), *points)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> DataFrame:
    """Score every whole text of ``docs (doc_id, text)`` for toxicity: doc_id and score.

    The score estimates the probability of toxic 1; :func:`fit_scorer` says
    what it learns from. A null text is scored as an empty one. Repeated or
    null doc_ids are rows of their own; other columns are ignored.
    """
    scorer = fit_scorer(docs, labels, sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, block.n), pa.array(scorer(block))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5, sample: int = 10_000) -> DataFrame:
    """The rows of ``docs``, with all columns, whose toxicity score stays below ``limit``.

    A null text is scored as an empty one; repeated rows are scored alike.
    """
    scorer, at = fit_scorer(docs, labels, sample), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [scorer(block) for _, block in blocks(batch.column(at))]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < limit))

    return docs.mapInArrow(keep, docs.schema)
