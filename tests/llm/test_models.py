"""Document statistics, boosted trees and the classifiers, on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from carrel.llm.boosting import fit_isotonic, fit_trees
from carrel.llm.quality_classifier import classify_quality
from carrel.llm.quality_rules import apply_quality_rules
from carrel.llm.statistics import COUNTS, count_form
from carrel.llm.toxicity import drop_toxic, score_toxicity


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered), len(lines), len(set(words)))


def test_counts_equal_plain_python(spark):
    rng = random.Random(7)
    texts = [None, "", " ", "\n\n", "a", "a b c a b c", "A b a B", "é#\n é#\né#\n\t\né#", "x\n x\nx \nx"]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "é", "#", "|", "\t"]) for _ in range(rng.randint(0, 200)))
              for _ in range(300)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    got = {r.doc_id: tuple(r[c] for c in COUNTS[:7]) for r in count_form(df).collect()}
    assert got == {i: _counts(t) for i, t in enumerate(texts)}


def test_trees_learn_and_keep_to_the_given_direction():
    rng = np.random.RandomState(1)
    x = rng.rand(4000, 3)
    y = ((x[:, 0] > 0.3) ^ (rng.rand(4000) < 0.1) | (x[:, 1] > 0.8)).astype(float)
    trees = fit_trees(x[:3000], y[:3000], [1, 1, -1])
    assert ((trees.margin(x[3000:]) > 0) == y[3000:]).mean() > 0.88
    steps = np.linspace(0, 1, 50)
    for feature, sign in ((0, 1), (1, 1), (2, -1)):
        for row in x[:40]:
            line = np.tile(row, (50, 1))
            line[:, feature] = steps
            assert (sign * np.diff(trees.margin(line)) >= -1e-9).all()
    points = fit_isotonic(trees.margin(x[3000:]), y[3000:])
    assert (np.diff(points[0]) >= 0).all() and (np.diff(points[1]) >= 0).all() and 0 < points[1][0] < points[1][-1] <= 1


def _corpus():
    """Made-up texts: a third is full of symbols (bad), a tenth insults (toxic), partly in invented words."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 8)))
    rows, labels = [], []
    for i in range(900):
        words = [word() for _ in range(rng.randint(60, 150))]
        bad, toxic = i % 3 == 0, i % 10 == 1
        if bad:
            words = [w + "###" for w in words]
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["idiot", "scum", "zorkle" + word(), "you moron"]))
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(not bad), int(toxic)))
    return rows, labels


def test_classifiers_on_held_out_texts(spark):
    rows, labels = _corpus()
    odd = [(None, None, "y"), (1000, "", "y"), (1000, "   ", "y"), (1001, "word " * 30000, "y")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, score string")
    known = spark.createDataFrame([r for r in labels if r[0] % 5] + [(None, 1, 1), (5000, 0, 0), (7, None, None)],
                                  "doc_id bigint, quality int, toxic int")
    truth = {r[0]: r[1:] for r in labels if r[0] % 5 == 0}
    quality = classify_quality(docs, known).collect()
    rules = apply_quality_rules(docs, known).collect()
    toxic = score_toxicity(docs, known).collect()
    assert len(quality) == len(rules) == len(toxic) == len(rows) + 4
    assert all(0 <= r.score <= 1 for r in quality + toxic)
    right = lambda found, k: np.mean([found[d] == bool(t[k]) for d, t in truth.items()])
    assert right({r.doc_id: r.score >= 0.3 for r in quality}, 0) > 0.98
    assert right({r.doc_id: r.kept for r in rules}, 0) > 0.98
    assert right({r.doc_id: r.score >= 0.5 for r in toxic}, 1) > 0.97
    clean = drop_toxic(docs, known)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(r.doc_id) for r in toxic if r.score < 0.5)


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "you idiot"), (2, "fine")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert {r.doc_id: r.score for r in score_toxicity(docs, none).collect()} == {1: 1.0, 2: 0.0}
    assert {r.score for r in classify_quality(docs, none).collect()} == {0.5}
    assert [r.kept for r in apply_quality_rules(docs, none).collect()] == [False, False]
    for f in (score_toxicity, classify_quality, apply_quality_rules):
        assert f(docs.limit(0), none).collect() == []


def test_insults_are_found_beside_typographic_marks_and_in_capitals(spark):
    # Insults made up for the test.
    texts = ["“idiot”", "idiot…", "l’idiot", "«\u00a0idiot\u00a0»", "IMBÉCILE", "¿Idiota?", "idiot—yes", "idiotée", "×", "É", "fine…", "Â", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r.doc_id for r in score_toxicity(docs, none).orderBy("doc_id").collect() if r.score] == list(range(7))
