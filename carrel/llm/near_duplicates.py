"""Join texts whose sets of word n-grams are similar, and group what is linked.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold. Comparing all texts with all others is out of the question, so:

1. One scan gives each text the size of its set, a bitmap with one hashed bit
   per n-gram, and its *tiles*. A tile joins texts that agree on four
   min-hashes. With ``bands`` independent fours, a linked pair misses every
   common tile with a chance of at most ``(1 - threshold ** 4) ** bands``,
   under 1e-10 as set by default: less than hash collisions at that scale.
   Texts that share no more than a common line hardly ever agree on four.
2. Each tile has a pivot. A text is first compared with two of its tiles'
   pivots, the one it meets most often and the smallest. That already joins
   most copies, however many there are, with two comparisons each.
3. Tiles that still hold several groups are looked at again. A text drops out
   if too many of its n-grams stand in no other text there to link with any.
4. Texts that are still in another group than the tile's main one are compared
   with a few more members of that group, and only what is left then with the
   rest of the tile. A pair inside one group adds nothing. Large tiles are cut
   into blocks, and each pair of blocks is compared on its own, as matrices of bits.

A pair is dropped early when the bitmaps prove that it shares too little: each
bit that only one text has stands for at least one n-gram that the other
lacks. What remains is decided by intersecting the sorted n-gram arrays.

Equal sets are one node throughout, so exact copies cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.storage import Scratch, stored
from carrel.llm.textscan import Block, blocks, bound_batches, mix, windows
from carrel.operators.components import connected_components
from carrel.session import cut_lineage

BITMAP_WORDS = 16
#: Texts of a tile are compared by finer bitmaps, so that few pairs leave it that do not link.
FINE_WORDS = 64
#: How many min-hashes the texts of a tile agree on.
AGREED = 4
#: How many members of a tile's main group a text meets before it meets all.
PARTNERS = 4
BLOCK_ROWS = 1024
FILTER_BITS = 1 << 24


def group_near_duplicates(docs: DataFrame, threshold_percent: int = 75, words: int = 5,
                          bands: int = 61) -> DataFrame:
    """Group the rows of ``docs (doc_id, text)`` by similarity of their word n-grams.

    Returns doc_id, n_shingles and component_id for each row: the number of
    distinct ``words``-grams of the lower-cased (A-Z) text, and the smallest
    doc_id that links of at least ``threshold_percent`` lead to.

    A text with fewer words has one n-gram, the whole sequence. A null, empty
    or blank text has none and links with nothing, not even another one. Rows
    that repeat a doc_id count as texts of their own; a null doc_id is never a
    group's smallest unless the group has no other. Other columns are ignored.
    """
    return _grouped(docs, threshold_percent, words, bands).select("doc_id", "n_shingles", "component_id")


def keep_one_per_group(docs: DataFrame, threshold_percent: int = 75, words: int = 5, bands: int = 61) -> DataFrame:
    """One row of ``docs``, with all columns, for each group of :func:`group_near_duplicates`.

    The smallest doc_id stays. Rows without any n-gram are in no group and all
    stay, except that of rows with equal doc_id and text, one stays.
    """
    chosen = _grouped(docs, threshold_percent, words, bands).groupBy(
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("row_key")).alias("component"),
        F.col("n_shingles") > 0).agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("key"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return rows.join(chosen.select("key"), "key").dropDuplicates(["key"]).select("row.*")


def _grouped(docs: DataFrame, threshold_percent: int, words: int, bands: int) -> DataFrame:
    """The columns of :func:`group_near_duplicates`, with each row's key and component node."""
    bound_batches(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signatures = stored(rows.mapInArrow(
        _signatures(words, bands),
        f"doc_id {id_type}, row_key bigint, node bigint, n_shingles bigint, tiles array<bigint>, "
        "bits array<bigint>"), "signatures")
    with Scratch() as scratch:
        links = cut_lineage(_links(rows, signatures, threshold_percent, words, scratch))
    groups = connected_components(links)
    labelled = (signatures.select("doc_id", "row_key", "n_shingles", "node").join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    smallest = (labelled.where("n_shingles > 0").groupBy("component")
                .agg(F.min("doc_id").alias("smallest")))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", "row_key", "component", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def _links(rows: DataFrame, signatures: DataFrame, percent: int, words: int, scratch: Scratch) -> DataFrame:
    """Enough exact links (a, b) between nodes to connect all that are linked at all."""
    placed = signatures.select("node", F.explode("tiles").alias("tile"))
    shared = (placed.groupBy("tile").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
              .where("pivot < last").select("tile", "pivot"))
    members = stored(placed.join(shared, "tile").distinct(), "tiles", scratch)
    nodes = stored(signatures.select("node", "n_shingles", "bits", "row_key")
                   .join(members.select("node").distinct(), "node")
                   .groupBy("node").agg(F.min("row_key").alias("row_key"),
                                        F.first("n_shingles").alias("n"), F.first("bits").alias("bits")),
                   "nodes", scratch)
    # Copies of a text may pass as well; each would repeat all pairs of their node.
    sets = stored(_only(rows, nodes.select("row_key")).mapInArrow(
        _sets(words), "node bigint, shingles array<bigint>").dropDuplicates(["node"]), "sets", scratch)
    sides = nodes.select("node", "n", "bits")

    to_pivot = (members.where("node <> pivot").groupBy("node", "pivot").agg(F.count("*").alias("met"))
                .groupBy(F.col("node").alias("a"))
                .agg(F.array(F.max_by("pivot", F.struct("met", "pivot")), F.min("pivot")).alias("pivots"))
                .select("a", F.explode("pivots").alias("b")))
    links = cut_lineage(_verified(_possible(to_pivot, sides, percent), sets, percent))
    # What the pivots did not join is compared with those members of each main group that meet
    # most others in their tiles: a text that many were copied from is close to all of them.
    mixed = stored(_without_loners(_mixed(members, links, scratch), sets, percent), "open", scratch)
    part = lambda k: F.when(F.pmod(F.xxhash64("node"), F.lit(PARTNERS)) == k, F.struct("meets", "node"))
    central = (mixed.groupBy("node", "component").agg(F.sum("members").alias("meets"))
               .groupBy(F.col("component").alias("main"))
               .agg(F.array_compact(F.array(*[F.max_by("node", part(k)) for k in range(PARTNERS)])).alias("others")))
    to_others = (mixed.where("component <> main").select(F.col("node").alias("a"), "main").distinct()
                 .join(central, "main").select("a", F.explode("others").alias("b")))
    links = cut_lineage(links.unionByName(_verified(_possible(to_others, sides, percent), sets, percent)))

    across = _across(_mixed(mixed, links, scratch), sets, percent)
    return links.unionByName(_verified(across.distinct(), sets, percent))


def _across(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) between groups of a tile that sizes and bitmaps do not rule out."""
    fine = sets.join(mixed.select("node").distinct(), "node").select("node", "shingles").mapInArrow(
        _fine_bitmaps, "node bigint, n bigint, bits array<bigint>")
    blocks = F.ceil(F.col("members") / BLOCK_ROWS)
    rows = (mixed.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
            .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
            .join(fine, "node")
            .select("tile", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "block",
                    "node", "component", "main", "n", "bits"))
    keys = ["tile", "low", "high"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare_blocks(percent), "a bigint, b bigint")


def _compare_blocks(percent: int):
    def pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node, component, main, n, block = (
            rows[c].to_numpy() for c in ("node", "component", "main", "n", "block"))
        bits = rows["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, FINE_WORDS)
        out = np.flatnonzero(component != main)
        common = np.zeros((len(out), len(node)), np.int64)
        for word in bits.T:
            common += np.bitwise_count(word[out, None] & word)
        # Bits that only one side has stand for n-grams that the other lacks.
        spare = n - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        most = common + np.minimum(spare[out, None], spare)
        mine, other = n[out, None], n
        may = ((most * (100 + percent) >= (mine + other) * percent) & (np.minimum(mine, other) * 100 >= np.maximum(mine, other) * percent)
               & (component[out, None] != component)
               # Two outsiders meet twice, once from each side: keep one of them.
               & ((component == main) | (node[out, None] < node)))
        if rows["low"][0] != rows["high"][0]:
            may &= block[out, None] != block
        a, b = np.nonzero(may)
        return node[out[a]], node[b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            if not rows.num_rows:
                continue
            keys = np.stack([rows[c].to_numpy() for c in ("tile", "low", "high")])
            ends = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            found = [pairs(rows.slice(start, end - start)) for start, end in zip([0, *ends], ends)]
            rest = rows.slice(ends[-1] if len(ends) else 0)
            for a, b in found:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        if rest is not None:
            yield pa.RecordBatch.from_arrays([*map(pa.array, pairs(rest))], ["a", "b"])
    return run


def _mixed(members: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of tiles that still hold several groups, with each tile's largest one as ``main``."""
    grouped = (members.select("tile", "node").join(connected_components(links), "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    main = (grouped.groupBy("tile", "component").agg(F.count("*").alias("size"))
            .groupBy("tile").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                 F.sum("size").alias("members"), F.count("*").alias("groups"))
            .where("groups > 1").drop("groups"))
    return stored(grouped.join(main, "tile"), "mixed", scratch)


def _without_loners(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``mixed`` whose text shares enough n-grams with all others there to link with one."""
    there = sets.join(mixed.select("node").distinct(), "node")
    own = (there.select("node", F.explode("shingles").alias("gram"))
           .groupBy("gram").agg(F.min("node").alias("node"), F.max("node").alias("last")).where("node = last")
           .groupBy("node").agg(F.count("*").alias("own")))
    loners = (there.select("node", F.size("shingles").alias("n")).join(own, "node")
              .where(F.col("own") * 100 > F.col("n") * (100 - percent)))
    return mixed.join(loners, "node", "left_anti")


def _possible(pairs: DataFrame, sides: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) that sizes and bitmaps do not rule out."""
    return (pairs.distinct().join(sides.toDF("a", "a_n", "a_bits"), "a").join(sides.toDF("b", "b_n", "b_bits"), "b")
            .where(_may_link(percent)).select("a", "b"))


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps leave room for the overlap that a link needs."""
    def only(x: str, y: str) -> Column:
        return sum((F.bit_count(F.col(x)[i].bitwiseAND(F.bitwise_not(F.col(y)[i])))
                    for i in range(BITMAP_WORDS)), F.lit(0))
    least = F.least(F.col("a_n"), F.col("b_n")) * 100 >= F.greatest(F.col("a_n"), F.col("b_n")) * percent
    most = F.least(F.col("a_n") - only("a_bits", "b_bits"), F.col("b_n") - only("b_bits", "a_bits"))
    return least & (most * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent)


def _only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is in ``keys``, and a few more, without shuffling any text.

    The keys are summed up in a table of hashed bits. It has 2^24 bits, so at
    most 2^18 rows are broadcast however many keys there are; with very many
    keys it lets more rows pass, which later joins ignore.
    """
    bit = F.pmod("row_key", F.lit(FILTER_BITS))
    place = lambda c: F.floor(c / 64).cast("bigint")
    one = F.expr(f"shiftleft(1L, CAST(pmod(row_key, {FILTER_BITS}) % 64 AS INT))")
    table = keys.groupBy(place(bit).alias("place")).agg(F.bit_or(one).alias("mask"))
    return (rows.withColumn("place", place(bit)).join(F.broadcast(table), "place")
            .where(F.col("mask").bitwiseAND(one) != 0).select("text"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sorted n-gram arrays share enough."""
    both = (pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
            .select("a", "b", "a_set", "b_set"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in batch.columns[2:]]
            keep = []
            for i in range(batch.num_rows):
                x, y = (flat[at[i]:at[i + 1]] for at, flat in sides)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return both.mapInArrow(compare, "a bigint, b bigint").distinct()


def _shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams, and where each text's begin; a short text has one."""
    starts, ends, first = block.words()
    hashed = block.hashes(starts, ends)
    grams, begin = windows(hashed, first, words)
    lengths = np.diff(first)
    short = np.flatnonzero((lengths > 0) & (lengths < words))
    if len(short):
        whole = [mix(np.append(hashed[first[d]:first[d + 1]], np.uint64(7)) * np.arange(
            1, 2 * lengths[d] + 2, 2, np.uint64)).sum(dtype=np.uint64) for d in short]
        grams = np.insert(grams, begin[short], np.array(whole, np.uint64))
        extra = np.zeros(len(begin), np.int64)
        extra[short + 1] = 1
        begin = begin + np.cumsum(extra)
    return grams, begin


def _bitmaps(grams: np.ndarray, begin: np.ndarray, size: int) -> pa.ListArray:
    """For each text ``size`` 64-bit words in which every n-gram sets one bit."""
    marks = np.zeros((len(begin) - 1, 64 * size), np.bool_)
    marks[np.repeat(np.arange(len(begin) - 1), np.diff(begin)), (grams >> np.uint64(40)) % np.uint64(64 * size)] = True
    bits = np.packbits(marks, axis=1).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, bits.size + 1, size, dtype=np.int32)), pa.array(bits.reshape(-1)))


def _fine_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begin = batch["shingles"].offsets.to_numpy()
        grams = batch["shingles"].values.to_numpy()[begin[0]:begin[-1]].view(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch["node"], pa.array(np.diff(begin).astype(np.int64)), _bitmaps(grams, begin - begin[0], FINE_WORDS)],
            ["node", "n", "bits"])


def _node(distinct: np.ndarray) -> int:
    """One 64-bit name for a set of n-grams."""
    total = mix(distinct ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64) + np.uint64(len(distinct))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in blocks(batch["text"]):
                grams, begin = _shingles(block, words)
                sets = [np.unique(grams[a:b]) for a, b in zip(begin[:-1], begin[1:])]
                at = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                flat = np.concatenate(sets).view(np.int64)
                # Sorted as signed numbers, as the array's type says.
                for a, b in zip(at[:-1], at[1:]):
                    flat[a:b].sort()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in sets], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(at), pa.array(flat))], ["node", "shingles"])
    return run


def _signatures(words: int, bands: int):
    salts = np.random.RandomState(11).randint(1, 1 << 32, (bands, AGREED, 2), np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in blocks(batch["text"]):
                grams, begin = _shingles(block, words)
                full = np.flatnonzero(np.diff(begin) > 0)
                sizes, nodes = np.zeros(block.n, np.int64), np.zeros(block.n, np.int64)
                for d in range(block.n):
                    distinct = np.unique(grams[begin[d]:begin[d + 1]])
                    sizes[d], nodes[d] = len(distinct), _node(distinct)
                tiles = np.zeros((len(full), bands), np.uint64)
                if len(full):
                    short = (grams >> np.uint64(32)).astype(np.uint32)
                    for k in range(bands):
                        agreed = np.full(len(full), k, np.uint64)
                        for flip, odd in salts[k]:
                            agreed = mix(agreed + np.minimum.reduceat((short ^ flip) * odd, begin[:-1][full]))
                        tiles[:, k] = agreed
                at = np.zeros(block.n + 1, np.int32)
                at[full + 1] = bands
                part = batch.slice(row, block.n)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["row_key"], pa.array(nodes), pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(np.cumsum(at, dtype=np.int32)),
                                              pa.array(tiles.reshape(-1).view(np.int64))),
                     _bitmaps(grams, begin, BITMAP_WORDS)],
                    ["doc_id", "row_key", "node", "n_shingles", "tiles", "bits"])
    return run
