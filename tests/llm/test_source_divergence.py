"""Vocabulary transducers and the comparison of sources, against plain dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from carrel.llm import source_divergence
from carrel.llm.source_divergence import _recount, audit_sources, terms_of
from carrel.llm.transducer import Transducer, build


def test_transducer_numbers_terms_and_spells_them():
    for seed in range(60):
        rng = random.Random(seed)
        terms = sorted({bytes(rng.choice(b"ab\xff") for _ in range(rng.randint(seed % 2, 6))) for _ in range(rng.randint(0, 60))})
        others = [bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 7))) for _ in range(100)]
        transducer, place = Transducer(build(terms)), {term: i for i, term in enumerate(terms)}
        assert transducer.ordinals(terms + others).tolist() == [place.get(term, -1) for term in terms + others]
        assert [transducer.term(i) for i in range(len(terms))] == terms


def test_common_endings_share_states():
    assert len(build([b"making", b"taking", b"waking"])) == 1 + 3 + 5


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "_PIECE_BYTES", 10)
    text = "Some wörds, then averyveryverylongword and a.b.c.d.e.f.g Ends".encode()
    assert [t for piece in terms_of(text) for t in piece] == source_divergence.TERM.findall(text.lower())
    assert list(terms_of(b"")) == []


def _expected(rows, least, top):
    docs = [tuple(x or "" for x in row) for row in rows]
    words = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
    used, groups = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        used[lang].update(set(words(text)))
        groups[lang, source].update(words(text))
    out = set()
    for lang, found in used.items():
        kept = [w for w, n in found.items() if n >= least]
        sources = {s: c for (l, s), c in groups.items() if l == lang}
        whole = sum(sources.values(), Counter())

        def shares(counts):
            n = sum(counts[w] for w in kept)
            return {w: 1 + 10**9 * (counts[w] + 2) // (n + 2 * len(kept)) for w in kept}

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        q = shares(whole)
        for source, counts in sources.items():
            p = shares(counts)
            pairs = [(other, sum(differ(p[w], o[w]) for w in kept)) for other, c in sources.items() if other != source for o in [shares(c)]]
            terms = [(w, differ(p[w], q[w])) for w in kept if counts[w] and p[w] > q[w]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(items[:limit])}
    return out


def test_shares_equal_those_of_dictionaries(spark):
    rng = random.Random(8)
    vocabulary = ["Tree", "tree", "été", "house", "HOUSE", "of", "日本", "x", "Ärger", "a_b", "n0t", "😀"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 12))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "ß", None]))
            for _ in range(300)] + [("rare words", "xx", "s1"), (None, "xx", "s2"), ("", "yy", "only")]
    docs = spark.createDataFrame([(*row, "n") for row in rows], "text string, lang string, source string, term string")
    got = [tuple(r) for r in audit_sources(docs.repartition(4), 10, 5).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, 10, 5)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_terms_that_sources_share_are_looked_up_once():
    looked_up = []

    class Known:
        def ordinals(self, lang, terms):
            looked_up.extend((lang, term) for term in terms)
            return np.array([{b"tree": 4, b"house": 7}.get(term, -1) for term in terms])

    rows = [("tree house tree", "en", "s1"), ("Tree rare", "en", "s2"), ("tree", "de", "s1")]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["text", "lang", "source"])
    counted = [tuple(row.values()) for part in _recount(Known())(iter([batch])) for row in part.to_pylist()]
    assert sorted(counted) == [("de", "s1", 4, 1), ("en", "s1", 4, 2), ("en", "s1", 7, 1), ("en", "s2", 4, 1)]
    assert sorted(looked_up) == [("de", b"tree"), ("en", b"house"), ("en", b"rare"), ("en", b"tree")]
