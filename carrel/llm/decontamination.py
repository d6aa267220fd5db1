"""Find benchmark items in documents, also with other numbers, names and units.

Texts are reduced to templates: numbers, names and units become typed
placeholders, everything else stays a lower-cased word. Windows of template
words are hashed and joined with those of the benchmark; so are windows of
the plain words, for copies whose capitals changed. A template window needs
enough ordinary words: without them any list of numbers would match any other,
so such lists match only with equal values. Matches between
one document and one item are split into copies of the item, and the slots of
each copy decide: a question whose parameters were exchanged replaces each
value by the same other value everywhere, an accidental match of phrases does not.

Documents are scanned once. A Bloom filter of fixed size over the benchmark's
windows leaves out nearly all windows before the join, so texts are never
shuffled to find leaks, and nothing that grows with the benchmark passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from carrel.llm.storage import stored
from carrel.llm.textscan import Block, blocks, bound_batches, windows

#: Units of measure and money that may follow a number.
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles",
         "mg", "g", "kg", "ton", "tons", "ounce", "ounces", "pound", "pounds",
         "ml", "l", "litre", "litres", "liter", "liters", "gallon", "gallons",
         "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks",
         "month", "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent"]
SHORTEST = 5
#: One word in so many must be ordinary, neither number nor name nor unit, where values may differ.
ORDINARY = 3
FILTER_BITS = 1 << 25
SLICE = 1 << 16

_byte = np.arange(256)
_DIGIT = (_byte >= 48) & (_byte <= 57)
_UPPER = (_byte >= 65) & (_byte <= 90)
_WORD = ((_byte | 32) >= 97) & ((_byte | 32) <= 122) | (_byte >= 128) | _DIGIT
_STOP = np.isin(_byte, list(b".!?:\n"))
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))


def _hashes(words: list[str]) -> np.ndarray:
    ends = np.cumsum([len(w.encode()) for w in words])
    block = Block(np.frombuffer("".join(words).encode(), np.uint8), np.array([0]))
    return np.sort(block.hashes(np.append(0, ends[:-1]), ends))


_UNIT_HASHES = _hashes(UNITS)


def _in(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def templates(block: Block) -> tuple[np.ndarray, ...]:
    """Each word's value and two templates, where it lies, and each text's first word.

    The template of a number, of a unit behind a number and of a name is a
    placeholder; else it is the word. Names are capitalised words. The first
    word of a sentence may be one or not: it is a name in the first template and
    a word in the second, whatever the rest of the text says.
    """
    data = block.data
    inside = _WORD[data]
    point = (data == 44) | (data == 46)
    point[:1], point[-1:] = False, False
    point[1:-1] &= _DIGIT[data[:-2]] & _DIGIT[data[2:]]
    starts, ends = block.runs(inside | point)
    first = np.searchsorted(starts, block.offsets)
    values = block.hashes(starts, ends)
    template, plain = values.copy(), values.copy()
    if not len(starts):
        return values, template, plain, starts, ends, first
    number = _DIGIT[data[starts]]
    stops = np.append(0, np.cumsum(_STOP[data] & ~point))
    opens = np.append(True, stops[starts[1:]] > stops[ends[:-1]])
    opens[first[:-1][first[:-1] < len(starts)]] = True
    capital = _UPPER[data[starts]]
    after = np.minimum(starts + 1, len(data) - 1)
    capital &= (ends - starts == 1) | ~_UPPER[data[after]]
    unit = np.append(False, number[:-1]) & _in(values, _UNIT_HASHES)
    for words, name in ((template, capital), (plain, capital & ~opens)):
        words[number], words[name], words[unit] = _NUMBER, _NAME, _UNIT
    return values, template, plain, starts, ends, first


def _new(readings: tuple[np.ndarray, ...], k: int, word: np.ndarray) -> np.ndarray:
    """Which windows of reading ``k`` differ from those of all earlier readings."""
    return np.logical_and.reduce([(readings[k][word] != earlier[word]).any(axis=1) for earlier in readings[:k]]
                                 or [np.ones(len(word), bool)])


def _lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """One list of values for each row of positions."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * at.shape[1]), pa.array(values[at].ravel()))


def _item_windows(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch["text"]):
                values, template, plain, _, _, first = templates(block)
                n_words = np.diff(first)
                for size in range(SHORTEST, words + 1):
                    for k, reading in enumerate(readings := (values, template, plain)):
                        grams, begin = windows(reading, first, size)
                        at = np.arange(len(grams))
                        item = np.searchsorted(begin, at, "right") - 1
                        word = (at - begin[item] + first[item])[:, None] + np.arange(size)
                        keep = (_new(readings, k, word) & (np.minimum(n_words[item], words) == size)
                                & ((reading[word] > _UNIT).sum(axis=1) * ORDINARY >= size))
                        at, item, word = at[keep], item[keep], word[keep]
                        rows = pa.array(row + item)
                        yield pa.RecordBatch.from_arrays(
                            [batch["item_id"].take(rows), batch["item_key"].take(rows), pa.array(n_words[item]),
                             pa.array(np.full(len(at), size)), pa.array(word[:, 0] - first[item]),
                             pa.array(grams[at].view(np.int64)), _lists(values.view(np.int64), word),
                             _lists(template <= _UNIT, word)],
                            ["item_id", "item_key", "n_words", "size", "place", "gram", "item_values", "slots"])
    return run


def _bits(gram: Column) -> Column:
    return F.array(gram.bitwiseAND(FILTER_BITS - 1), F.shiftrightunsigned(gram, 32).bitwiseAND(FILTER_BITS - 1))


def _filter(grams: DataFrame) -> np.ndarray:
    """A Bloom filter with two bits for each window; at most ``FILTER_BITS`` / 64 rows reach the driver."""
    cells = (grams.select(F.explode(_bits(F.col("gram"))).alias("bit"))
             .groupBy(F.shiftright("bit", 6).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, CAST(bit & 63 AS INT)))").alias("bits")).toPandas())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return table.view(np.uint64)


def _passes(table: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Positions of the windows that the filter lets through."""
    def marked(some: np.ndarray) -> np.ndarray:
        bit = some & np.uint64(FILTER_BITS - 1)
        return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)

    # Slices keep what is computed on the way small, however long a text is.
    at = np.concatenate([begin + np.flatnonzero(marked(grams[begin:begin + SLICE]))
                         for begin in range(0, len(grams), SLICE)] or [np.zeros(0, np.int64)])
    return at[marked(grams[at] >> np.uint64(32))]


def _text_windows(table: np.ndarray, sizes: list[int]):
    def scan(batch: pa.RecordBatch, row: int, block: Block) -> Iterator[pa.RecordBatch]:
        values, template, plain, starts, ends, first = templates(block)
        characters = None
        for size in sizes:
            for k, reading in enumerate(readings := (values, template, plain)):
                grams, begin = windows(reading, first, size)
                at = _passes(table, grams)
                text = np.searchsorted(begin, at, "right") - 1
                word = (at - begin[text] + first[text])[:, None] + np.arange(size)
                new = _new(readings, k, word)
                at, text, word = at[new], text[new], word[new]
                if not len(at):
                    continue
                if characters is None:
                    characters = np.append(np.int32(0), np.cumsum((block.data & 0xC0) != 0x80, dtype=np.int32))
                origin = characters[block.offsets[text]][:, None]
                every = np.arange(word.size).reshape(word.shape)
                rows = pa.array(row + text)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["text_key"].take(rows), pa.array(word[:, 0] - first[text]),
                     pa.array(grams[at].view(np.int64)), _lists(values.view(np.int64), word),
                     _lists((characters[starts[word]] - origin).ravel(), every),
                     _lists((characters[ends[word]] - origin).ravel(), every)],
                    ["doc_id", "text_key", "word", "gram", "text_values", "begins", "ends"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch["text"]):
                # What a block needs is freed before the next one.
                yield from scan(batch, row, block)
    return run


def _judge(cover: float, run: int, schema: pa.Schema):
    """Whether the matching windows of one text and one item hold a copy, and the best one."""
    def judge(match: pa.Table) -> pa.Table:
        def flat(name: str) -> np.ndarray:
            return match[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

        length, size = match["n_words"][0].as_py(), match["size"][0].as_py()
        place, word = ((match[c].to_numpy()[:, None] + np.arange(size)).ravel() for c in ("place", "word"))
        item_values, slots = np.zeros(length, np.int64), np.zeros(length, bool)
        item_values[place], slots[place] = flat("item_values"), flat("slots")
        words, at = np.unique(word, return_index=True)
        text_values, begins, ends = (flat(c)[at] for c in ("text_values", "begins", "ends"))
        pairs = np.unique(np.column_stack([place, word]), axis=0)
        least = min(cover * length, run)
        best = None
        for copy in _alignments(pairs, length, least) if len(np.unique(place)) >= least else ():
            share = len(np.unique(copy[:, 0])) / length
            unbroken = len(copy) >= run and (np.ptp(copy, axis=0) == len(copy) - 1).all()
            if share < cover and not unbroken:
                continue
            of_text = np.searchsorted(words, copy[:, 1])
            changed = _changed(item_values[copy[:, 0]], text_values[of_text], slots[copy[:, 0]])
            if changed is not None and (best is None or (share, -changed) > best[:2]):
                best = share, -changed, int(begins[of_text.min()]), int(ends[of_text.max()])
            if best and best[:2] == (1, 0):
                break
        if best is None:
            return schema.empty_table()
        return pa.Table.from_arrays(
            [match[c].slice(0, 1) for c in ("doc_id", "text_key", "item_id")]
            + [pa.array([v], schema.field(c).type) for c, v in
               (("cover", best[0]), ("n_changed", -best[1]), ("start", best[2]), ("length", best[3] - best[2]))],
            schema=schema)
    return judge


def _changed(item: np.ndarray, text: np.ndarray, slots: np.ndarray) -> int | None:
    """How many values were exchanged, or None if one value became several or few words are ordinary."""
    swaps = np.unique(np.column_stack([item[slots], text[slots]]), axis=0)
    same = swaps[:, 0] == swaps[:, 1]
    values_of_item = len(np.unique(swaps[:, 0]))
    # An exact copy in pieces beside a changed one still counts: then every value also keeps its own.
    if same.sum() == values_of_item:
        return 0
    return int((~same).sum()) if len(swaps) == values_of_item and (~slots).sum() * ORDINARY >= len(slots) else None


def _alignments(pairs: np.ndarray, length: int, least: float) -> Iterator[np.ndarray]:
    """Ways to read the matching words (place in the item, place in the text) as one copy of the item.

    First those with one distance between both places, of at least ``least``
    words, and their unbroken runs. Then chains of such runs in the order of the item, for copies with
    words put in or left out. At last all matches together, for copies whose
    parts lie far apart.
    """
    shift = pairs[:, 1] - pairs[:, 0]
    order = np.lexsort((pairs[:, 0], shift))
    pairs, shift = pairs[order], shift[order]
    for part in np.split(pairs, np.flatnonzero(np.diff(shift)) + 1):
        if len(part) >= least:
            yield part
    runs = np.split(pairs, np.flatnonzero((np.diff(shift) != 0) | (np.diff(pairs[:, 0]) != 1)) + 1)
    yield from (run for run in runs if len(run) >= least)
    chains: list[list[np.ndarray]] = []
    open_chains: list[list[np.ndarray]] = []
    for run in sorted(runs, key=lambda r: (r[0, 1], r[0, 0])):
        open_chains = [c for c in open_chains if run[0, 1] - c[-1][-1, 1] <= length]
        # Where a word is left out of a list, both runs may claim the few words around it.
        fits = [(abs(int(np.subtract(*run[0]) - np.subtract(*c[-1][-1]))), k, overlap) for k, c in enumerate(open_chains)
                if (overlap := max(0, int((c[-1][-1] + 1 - run[0]).max()))) < min(SHORTEST, len(run))]
        if fits:
            _, k, overlap = min(fits)
            open_chains[k].append(run[overlap:])
        else:
            chains.append([run])
            open_chains.append(chains[-1])
    for chain in chains:
        if len(chain) > 1 and sum(map(len, chain)) >= least:
            yield np.concatenate(chain)
    yield pairs


def _leaks(docs: DataFrame, benchmark: DataFrame, words: int, cover: float, run: int) -> DataFrame:
    """The rows of :func:`find_leaks`, with a hash of the document's text."""
    bound_batches(docs.sparkSession)
    id_type, item_type = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    items = stored(benchmark.where("text IS NOT NULL").select("item_id", F.xxhash64("text").alias("item_key"), "text").mapInArrow(
        _item_windows(words), f"item_id {item_type.simpleString()}, item_key bigint, n_words bigint, size bigint, "
        "place bigint, gram bigint, item_values array<bigint>, slots array<boolean>"), "benchmark-windows")
    sizes = sorted(r["size"] for r in items.select("size").distinct().collect())
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _text_windows(_filter(items), sizes), f"doc_id {id_type.simpleString()}, text_key bigint, word bigint, gram bigint, "
        "text_values array<bigint>, begins array<int>, ends array<int>")
    matches = found.join(items, "gram")
    schema = StructType([StructField("doc_id", id_type), StructField("text_key", LongType()), StructField("item_id", item_type),
                         StructField("cover", DoubleType()), StructField("n_changed", IntegerType()),
                         StructField("start", IntegerType()), StructField("length", IntegerType())])
    return matches.groupBy("doc_id", "text_key", "item_id", "item_key").applyInArrow(
        _judge(cover, run, to_arrow_schema(schema)), schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 8, cover: float = 0.5,
               run: int = 50) -> DataFrame:
    """Find the items of ``benchmark (item_id, text)`` in every whole text of ``docs (doc_id, text)``.

    Returns one row per document and item: doc_id, item_id, cover (the share
    of the item's words in windows of ``words`` that match: at least
    ``cover``, or less if ``run`` words in a row match), n_changed (values that
    were exchanged), and the matching part's start and length in characters.
    Shorter items match as a whole;
    those under five words prove nothing and are left out, as are null texts.
    Repeated or null doc_ids with different texts are documents of their own; rows equal
    in both count once. Other columns are ignored.
    """
    return _leaks(docs, benchmark, words, cover, run).drop("text_key")


def drop_leaked(docs: DataFrame, benchmark: DataFrame, words: int = 8, cover: float = 0.5,
                run: int = 50) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, as :func:`find_leaks` finds them.

    Null and empty texts stay, and so does every repeated row of a clean document.
    """
    leaked = stored(_leaks(docs, benchmark, words, cover, run).select("doc_id", "text_key").distinct(), "leaked")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key"))
    return rows.join(leaked, (F.col("key") == F.col("text_key")) & F.col("row.doc_id").eqNullSafe(F.col("doc_id")),
                     "left_anti").select("row.*")
