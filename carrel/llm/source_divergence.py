"""How the vocabularies of sources differ, within each language.

Terms that enough documents of a language use become its vocabulary: sorted,
and built into transducers that give each term its ordinal. The transducers
lie in the shared folder, where all tasks map them into memory, so that
neither the driver nor a broadcast holds a vocabulary. A second scan streams
the texts through them and counts ordinals per source.

A term's share of a source is compared with its share of another source or of
the whole language. All numbers are integers, so results do not depend on the
order of summation.
"""

from __future__ import annotations

import os
import re
import uuid
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carrel.llm.storage import mounted, stored
from carrel.llm.textscan import bound_batches
from carrel.llm.transducer import Transducer, build
from carrel.session import scratch_path

#: ASCII letters and all characters beyond ASCII, as UTF-8.
TERM = re.compile(rb"[A-Za-z\x80-\xff]+")
_BETWEEN = re.compile(rb"[^A-Za-z\x80-\xff]")
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_PIECE_BYTES = 1 << 20
_COUNTED = 400_000
_WAITING = 4_000_000
_BLOCK = 4096
#: Shares are counted in parts of this.
UNIT = 1_000_000_000


def audit_sources(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the term shares of all sources in ``docs (text, lang, source)``, language by language.

    A term is a run of letters, with A-Z lower-cased; everything beyond ASCII
    counts as a letter. The vocabulary of a language holds the V terms that at least
    ``min_documents`` of its documents use. With ``count`` of the N occurrences in a group,
    a term's share is 1 + UNIT * (count + 2) / (N + 2V), rounded down, and two
    shares differ by their squared difference over their sum, rounded down.

    Returns lang, source, part, item, value and rank (from 1, by value, then item):

    - part ``pair``: each other source of the language, with the sum of the
      differences over the whole vocabulary;
    - part ``term``: the ``top`` terms that the source uses more than its language
      does, with their difference from it.

    Null texts, languages and sources are read as empty, and an empty one is a
    language or source like others. A language without vocabulary has only
    pairs, with value 0. Repeated rows count as documents of their own.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    folder = scratch_path(docs.sparkSession, "vocabulary")
    used = docs.select("text", "lang").mapInArrow(_documents_with_terms, "lang string, term binary, n bigint")
    kept = used.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents).select("lang", "term")
    shards = _build_vocabulary(kept, folder)
    vocabulary = Vocabulary([row.asDict() for row in shards.collect()])
    counts = stored(docs.mapInArrow(_recount(vocabulary), "lang string, source string, ordinal bigint, n bigint")
                    .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "term-counts")

    sizes = shards.groupBy("lang").agg(F.sum("n_terms").alias("v"))
    groups = stored(
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").join(sizes, "lang", "left")
        .fillna(0, ["n", "v"]).select("lang", "source", "n", "v", (F.col("n") + 2 * F.col("v")).alias("whole")), "sources")
    languages = groups.groupBy("lang").agg((F.sum("n") + 2 * F.max("v")).alias("lang_whole"))
    terms = (counts.join(groups.select("lang", "source", "whole"), ["lang", "source"])
             .select("lang", "ordinal", "n", F.struct("source", _share("n", "whole").alias("share")).alias("used"))
             .groupBy("lang", "ordinal").agg(F.sum("n").alias("n"), F.collect_list("used").alias("used")))
    terms = stored(terms, "term-shares")
    return _pairs(terms, groups).unionByName(_own_terms(terms, languages, vocabulary, top))


def _share(count: str, whole: str) -> Column:
    # The product can exceed 64 bits.
    return F.expr(f"1 + CAST({UNIT} AS DECIMAL(10, 0)) * CAST({count} + 2 AS DECIMAL(20, 0)) DIV {whole}").cast("bigint")


def _ranked(rows: DataFrame, part: str, tie: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)
    return rows.select("*", F.lit(part).alias("part"), F.row_number().over(order).alias("rank"))


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The part ``pair``, summed over blocks of the vocabulary, each with all sources side by side."""
    block = F.floor(F.col("ordinal") / _BLOCK).alias("block")
    blocks = terms.select("lang", "ordinal", "used", block)
    sources = (blocks.select("lang", "block").distinct().join(groups.where("v > 0"), "lang")
               .select("lang", "block", "source", _share("0", "whole").alias("unused")).toDF("language", "part", "source", "unused"))
    sums = (blocks.groupBy("lang", "block").cogroup(sources.groupBy("language", "part"))
            .applyInPandas(_differences, "lang string, source string, item string, value bigint")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    # The result has a row for each pair in any case.
    all_pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
                 .where("source <> item"))
    return (_ranked(all_pairs.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]), "pair", "item")
            .select("lang", "source", "part", "item", "value", "rank"))


def _differences(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    names = sorted(sources["source"])
    place = {name: i for i, name in enumerate(names)}
    unused = sources.set_index("source")["unused"].loc[names].to_numpy(np.int64)
    shares = np.repeat(unused[:, None], len(terms), axis=1)
    for column, used in enumerate(terms["used"]):
        for one in used:
            shares[place[one["source"]], column] = one["share"]
    out = []
    for i, name in enumerate(names):
        value = ((shares - shares[i]) ** 2 // (shares + shares[i])).sum(axis=1)
        out.append(pd.DataFrame({"source": name, "item": names, "value": value}))
    return pd.concat(out).assign(lang=terms["lang"].iloc[0])[["lang", "source", "item", "value"]]


def _own_terms(terms: DataFrame, languages: DataFrame, vocabulary: Vocabulary, top: int) -> DataFrame:
    """The part ``term``. Ordinals follow the order of terms, so they also break ties."""
    shares = (terms.join(languages, "lang").select("lang", "ordinal", _share("n", "lang_whole").alias("q"), F.explode("used").alias("used"))
              .select("lang", "ordinal", "q", F.col("used.source").alias("source"), F.col("used.share").alias("p")))
    rows = shares.where("p > q").select("lang", "source", "ordinal", F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))
    best = _ranked(rows, "term", "ordinal").where(F.col("rank") <= top)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [vocabulary.term(lang, n).decode() for lang, n in zip(batch["lang"].to_pylist(), batch["ordinal"].to_pylist())]
            yield batch.set_column(3, "item", pa.array(terms, pa.string())).select(range(6))

    return best.select("lang", "source", "part", "ordinal", "value", "rank").mapInArrow(
        spell, "lang string, source string, part string, item string, value bigint, rank int")


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in UTF-8, a list for each piece of about 1 MB; pieces end between terms."""
    text = text.translate(_LOWER)
    first = 0
    while first < len(text):
        gap = _BETWEEN.search(text, first + _PIECE_BYTES) if len(text) - first > _PIECE_BYTES else None
        last = gap.start() if gap else len(text)
        yield TERM.findall(text, first, last)
        first = last


def _documents_with_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each language use each term, summed up within the task."""
    counts: defaultdict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                ["lang", "term", "n"])
        counts.clear()

    for batch in batches:
        for text, lang in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["lang"].to_pylist()):
            counts[lang].update(set().union(*terms_of(text)))
        if sum(map(len, counts.values())) > _COUNTED:
            yield from flush()
    yield from flush()


def _build_vocabulary(kept: DataFrame, folder: str) -> DataFrame:
    """Write transducers for the sorted terms of ``kept (lang, term)``.

    Each partition writes one for each of its languages. Returns one row for each: lang,
    first (its first term), n_terms, path, and base, the ordinal of the first term.
    """
    root = mounted(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = ((lang, term) for batch in batches for lang, term in zip(batch["lang"].to_pylist(), batch["term"].to_pylist()))
        pair = next(pairs, None)
        while pair is not None:
            lang, first, n, path = *pair, 0, os.path.join(root, f"{uuid.uuid4().hex}.npy")

            def same_language() -> Iterator[bytes]:
                nonlocal pair, n
                while pair is not None and pair[0] == lang:
                    n += 1
                    yield pair[1]
                    pair = next(pairs, None)

            arcs = build(same_language())
            os.makedirs(root, exist_ok=True)
            np.save(path, arcs)
            yield pa.RecordBatch.from_pydict({"lang": [lang], "first": pa.array([first], pa.binary()), "n_terms": [n], "path": [path]})

    written = stored(kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
                     .mapInArrow(write, "lang string, first binary, n_terms bigint, path string"), "shards")
    before = Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("base", F.coalesce(F.sum("n_terms").over(before), F.lit(0)))


class Vocabulary:
    """Finds ordinals and terms in transducers that lie in files; opens only those it needs."""

    def __init__(self, shards: list[dict]):
        self._shards: dict[str, list[dict]] = {}
        for shard in sorted(shards, key=lambda s: (s["lang"], s["base"])):
            self._shards.setdefault(shard["lang"], []).append(shard | {"first": bytes(shard["first"])})
        self._open: dict[str, Transducer] = {}

    def _transducer(self, shard: dict) -> Transducer:
        if shard["path"] not in self._open:
            self._open[shard["path"]] = Transducer(np.load(shard["path"], mmap_mode="r"))
        return self._open[shard["path"]]

    def ordinals(self, lang: str, terms: list[bytes]) -> np.ndarray:
        """The ordinals of ``terms`` among those kept for ``lang``, or -1."""
        shards, found = self._shards.get(lang, []), np.full(len(terms), -1)
        firsts = [shard["first"] for shard in shards]
        home = np.array([bisect_right(firsts, term) - 1 for term in terms], np.int64)
        for i in np.unique(home[home >= 0]):
            here = np.flatnonzero(home == i)
            local = self._transducer(shards[i]).ordinals([terms[k] for k in here])
            found[here] = np.where(local >= 0, local + shards[i]["base"], -1)
        return found

    def term(self, lang: str, ordinal: int) -> bytes:
        shards = self._shards[lang]
        shard = shards[bisect_right([shard["base"] for shard in shards], ordinal) - 1]
        return self._transducer(shard).term(ordinal - shard["base"])


def _numbering() -> defaultdict[bytes, int]:
    """Numbers its keys from 0, in the order in which they are first asked for."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def _recount(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sources share many terms: each is held and looked up once for a language, and sources have its number.
        numbers: defaultdict[str, defaultdict[bytes, int]] = defaultdict(_numbering)
        used: defaultdict[tuple[str, str], list[np.ndarray]] = defaultdict(list)
        waiting = 0

        def flush() -> Iterator[pa.RecordBatch]:
            ordinals = {lang: vocabulary.ordinals(lang, list(terms)) for lang, terms in numbers.items()}
            for (lang, source), parts in used.items():
                terms, n = np.unique(np.concatenate(parts), return_counts=True)
                found = ordinals[lang][terms]
                known = found >= 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * known.sum(), pa.string()), pa.array([source] * known.sum(), pa.string()),
                     pa.array(found[known]), pa.array(n[known])], ["lang", "source", "ordinal", "n"])
            numbers.clear()
            used.clear()

        for batch in batches:
            for text, lang, source in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["lang"].to_pylist(), batch["source"].to_pylist()):
                for terms in terms_of(text):
                    used[lang, source].append(np.fromiter(map(numbers[lang].__getitem__, terms), np.int32, len(terms)))
                    waiting += len(terms)
            if waiting > _WAITING or sum(map(len, numbers.values())) > _COUNTED:
                yield from flush()
                waiting = 0
        yield from flush()
    return run
