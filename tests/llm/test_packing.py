"""Packing and token counts, against plain tokenisation and brute force."""

import os
import random
import zlib

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from carrel.llm import token_counts
from carrel.llm.bpe import PATTERN, Encoder, read_ranks
from carrel.llm.packing import join_sequences, pack_documents, plan_sequences

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.json")
# Made up to hold odd white space, marks and letters.
ODD = ["", " ", "a", " a", "a  b", "a \nb", "a\n b", "a\n\nb c", "it's we'll 'd", "x  y  z", "é è\t ü ", "\x1c a \x85b",
       "<|endoftext|> end", "日本 語 text", "1234 5 6a b7", "... --- ###", "trailing \n", "\r\n mixed \x0b c", "😀 😀😀 a"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def _texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("ab é\n '.1") for _ in range(rng.randint(0, 60))) for _ in range(2000)]


def test_cached_encoding_equals_the_tokenizer(tokenizer):
    encoder = Encoder(VOCABULARY)
    texts = _texts() + [" " * 1_000_000, "a " + "\n" * 1_000_000 + "b", "a" * 1_000_000]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_places_every_token_once(spark, tokenizer):
    rng = random.Random(4)
    texts = ODD + [None, "word " * 3000, "word " * 1023, "word" + " word" * 1022, "word" + " word" * 2046] + [
        "word " * rng.randint(1, 900) for _ in range(300)]
    rows = [(i, t, 9) for i, t in enumerate(texts)] + [(None, "no number", 1), (5, "again", 1)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, length int").repartition(5),
                            VOCABULARY, keep_ids=True)
    got = packed.collect()
    by_document, by_sequence = {}, {}
    for r in got:
        by_document.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
    for i, t in enumerate(texts):
        if i == 5:
            continue
        pieces = sorted(by_document[i], key=lambda r: r.piece)
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert [x for r in pieces for x in r.ids] == ids
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length == 1024 for r in pieces[1:]) and len(pieces) == -(-len(ids) // 1024)
    assert len(by_document[5]) == 2 and len(by_document[None]) == 1
    for parts in by_sequence.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    total = sum(r.length for r in got)
    assert len(by_sequence) <= 1.02 * total / 1024 + 2
    joined = {r.sequence_id: r for r in join_sequences(packed).collect()}
    assert all(len(joined[s].ids) == sum(r.length for r in parts) for s, parts in by_sequence.items())


def test_two_parts_replace_the_smallest():
    # 60 + 30 leaves 10; 22 and 18 together fill the gap of 40.
    rows = plan_sequences({60: 1, 30: 1, 22: 1, 18: 1}, 100)
    assert {r[0] for r in rows if r[4] == 0} == {60, 22, 18}


def test_packing_nothing(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), VOCABULARY).collect() == []


def test_token_counts_equal_those_of_all_splits(spark):
    scores = token_counts.unigram_scores(read_ranks(RANKS))
    counter = token_counts.Counter(scores)

    def brute(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[s][0] + scores[word[s:end]], best[s][1] - 1)
                            for s in range(end) if word[s:end] in scores))
        return -best[-1][1]

    pattern = regex.compile(PATTERN)
    texts = _texts()
    for text, got in zip(texts, counter.count(texts), strict=True):
        pretokens = pattern.findall(text)
        assert got == (len(pretokens), sum(brute(p.encode()) for p in pretokens)), repr(text)
    rows = spark.createDataFrame([(1, "two words", "x"), (None, None, "y"), (1, "", "z")],
                                 "doc_id bigint, text string, n_tokens string")
    got = token_counts.count_tokens(rows, RANKS).collect()
    assert sorted(r[1:] for r in got) == [(0, 0, 0), (0, 0, 0), (2, 2, 9)]
    assert token_counts.count_tokens(rows.limit(0), RANKS).collect() == []


def test_long_words_are_counted_like_short_ones(monkeypatch):
    counter = token_counts.Counter(token_counts.unigram_scores(read_ranks(RANKS)))
    rng = random.Random(4)
    words = [("".join(rng.choices("acgtéth", k=n))).encode() for n in (1, 5, 300, 1500)] + [b"a" * 900]
    monkeypatch.setattr(token_counts, "SCANNED", 130)
    assert {word: counter._alone(word) for word in words} == counter._trie(sorted(words))
    monkeypatch.undo()
    (pretokens, tokens), = counter.count(["".join(rng.choices("ACGT", k=1_000_000))])
    assert pretokens == 1 and 300_000 < tokens < 1_000_000
