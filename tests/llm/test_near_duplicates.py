"""Grouping by n-gram similarity, against a comparison of all pairs."""

import random
import re

from carrel.llm import near_duplicates
from carrel.llm.near_duplicates import group_near_duplicates


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _brute_force(rows):
    sets = [_shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if both and 100 * both >= 75 * (len(x) + len(sets[j]) - both):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(least.get(root(i), doc), doc)
    return sorted((repr(doc), len(s), repr(least.get(root(i)) if s else doc))
                  for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(30))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(20, 200))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [f"{passage}\n{' '.join(word() for _ in range(20))}" for _ in range(15)]
    texts += [None, "", "  \n", None, "one", "ONE", "one two", "One\ttwo", "É É É É É É", "é é é é é é",
              " ", "x " * 5000, "x " * 4000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (3, "other words under the same number here"), (None, texts[4])]
    rng.shuffle(rows)
    df = spark.createDataFrame([(d, t, 1, "n") for d, t in rows], "doc_id bigint, text string, n int, node string")
    result = group_near_duplicates(df)
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((repr(r[0]), r[1], repr(r[2])) for r in result.collect()) == _brute_force(rows)


def test_copies_of_a_text_are_compared_once(spark, monkeypatch):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(1, text)] * 9 + [(2, text)] * 9 + [(3, text + " more")] * 9 + [(4, "something else")]
    seen, verified = [], near_duplicates._verified

    def counted(pairs, sets, percent):
        seen.append((sets.count(), sets.select("node").distinct().count()))
        return verified(pairs, sets, percent)

    monkeypatch.setattr(near_duplicates, "_verified", counted)
    result = group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in result} == {(1, 1), (2, 1), (3, 1), (4, 4)}
    assert set(seen) == {(2, 2)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert group_near_duplicates(empty).collect() == []


def test_chains_of_near_copies_in_large_tiles(spark, monkeypatch):
    # Each text differs from the next in one word, so that only neighbours link. A few rows fill a block.
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    monkeypatch.setattr(near_duplicates, "PARTNERS", 1)
    words, texts = [f"start{i}" for i in range(45)], []
    for i in range(40):
        words[i] = f"changed{i}"
        texts.append(" ".join(words))
    rows = list(enumerate(texts))
    random.Random(1).shuffle(rows)
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((repr(r[0]), r[1], repr(r[2])) for r in got) == _brute_force(rows)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(5, text, "a"), (3, text + " more", "b"), (9, text, "c"), (None, text, "d"), (7, "", "e"), (8, None, "f"),
            (8, None, "f"), (4, "other words that nobody else has here", "g")]
    kept = near_duplicates.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string, component string"))
    assert sorted(map(tuple, kept.collect())) == [(3, text + " more", "b"), (4, "other words that nobody else has here", "g"),
                                                  (7, "", "e"), (8, None, "f")]


def test_few_pairs_are_made_in_a_large_group_of_near_copies(spark, monkeypatch):
    # Made-up text: many changed copies of one original, half of them too far from it to link.
    rng = random.Random(8)
    base, texts = [f"word{i}" for i in range(120)], []
    for i in range(300):
        copy = list(base)
        for place in rng.sample(range(4, 116, 5), 2 if i % 2 else 6):
            copy[place] = f"changed{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    seen, possible, across = [], near_duplicates._possible, near_duplicates._across
    monkeypatch.setattr(near_duplicates, "_possible", lambda pairs, *rest: (seen.append(pairs.count()), possible(pairs, *rest))[1])
    monkeypatch.setattr(near_duplicates, "_across", lambda *args: (found := across(*args), seen.append(found.count()))[0])
    rows = list(enumerate(texts))
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((repr(r[0]), r[1], repr(r[2])) for r in got) == _brute_force(rows)
    assert len(seen) == 3 and max(seen) <= 5 * len(rows), seen
