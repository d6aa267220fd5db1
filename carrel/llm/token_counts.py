"""Count the tokens of texts under a unigram model over a given vocabulary.

The best split of a word into vocabulary entries is found from left to right:
the score of a prefix is that of a shorter prefix plus the last entry's. Words
that begin alike share these scores, so distinct pre-tokens go into a trie
whose nodes keep the prefix's best score and its number of tokens. Each node is
computed once; a word's count is read at its terminal node. A very long word
shares its prefixes with no other: it is scanned alone, which takes time in proportion to its length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from carrel.llm.bpe import PATTERN, new_words, read_ranks
from carrel.llm.textscan import VALUES_AS_WRITTEN, Block, bound_batches

#: Bytes from which on a word is scanned alone, and how many of them at once.
LONG_WORD = 1_000
SCANNED = 1 << 18


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Count the tokens of every whole text of ``docs (doc_id, text)``.

    Returns doc_id, n_pretokens, n_tokens and n_bytes for each row. A null or
    empty text has none. Repeated or null doc_ids are rows of their own; other
    columns are ignored. ``ranks_path`` is a rank file that every worker can
    read; see :func:`unigram_scores` for how it is used.
    """
    bound_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(unigram_scores(read_ranks(ranks_path)))
        for batch in batches:
            texts = batch["text"].fill_null("").to_pylist()
            counts = list(counter.count(texts))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([c[0] for c in counts], pa.int64()),
                 pa.array([c[1] for c in counts], pa.int64()),
                 pa.array([len(text.encode()) for text in texts], pa.int64())],
                ["doc_id", "n_pretokens", "n_tokens", "n_bytes"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n_pretokens bigint, n_tokens bigint, n_bytes bigint")


def unigram_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log probabilities of vocabulary entries that are only ranked.

    Entries are ranked by how often they were wanted, so their probability
    falls as one over the rank (Zipf's law). The 256 single bytes, which come
    first only by convention, get the smallest one.
    """
    last = max(ranks.values()) + 1
    return {token: -math.log(last if len(token) == 1 else rank - 255) for token, rank in ranks.items()}


class Counter:
    """Token counts of texts."""

    def __init__(self, scores: dict[bytes, float]):
        self._pretokens = regex.compile(PATTERN).findall
        self._words: dict[str, tuple[int, int] | None] = {}
        tokens = list(scores)
        hashes = _joined(tokens)
        order = np.argsort(hashes)
        self._entries = hashes[order]
        self._scores = np.array([scores[token] for token in tokens])[order]
        self._lengths = sorted({len(token) for token in tokens})
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[hashes >> np.uint64(44)] = True

    def count(self, texts: list[str]) -> Iterator[tuple[int, int]]:
        """Pre-tokens and tokens of each text.

        A single space between other characters goes to the word behind it,
        so words parted this way are counted once and looked up.
        """
        words = new_words(texts, self._words)
        if words:
            pretokens = self._pretokens(" " + " ".join(words))
            first = np.flatnonzero([p[0] == " " for p in pretokens])
            tokens = np.add.reduceat(self._tokens(pretokens), first)
            sizes = np.diff(np.append(first, len(pretokens)))
            self._words.update(zip(words, zip(sizes.tolist(), tokens.tolist()), strict=True))
        known = self._words
        looked_up, rest = [], []
        for text in texts:
            first, space, others = text.partition(" ")
            found = [known[word] for word in others.split(" ")] if space else []
            odd = None in found or not first or first[-1].isspace()
            looked_up.append((0, 0) if odd or not found else tuple(map(sum, zip(*found))))
            rest.append(self._pretokens(text if odd else first))
        tokens = np.append(0, np.cumsum(self._tokens([p for pretokens in rest for p in pretokens])))
        at = 0
        for (pretokens, known_tokens), more in zip(looked_up, rest):
            yield pretokens + len(more), known_tokens + int(tokens[at + len(more)] - tokens[at])
            at += len(more)

    def _tokens(self, pretokens: list[str]) -> np.ndarray:
        """Tokens in the best split of each pre-token; of equal splits, the one with fewer."""
        words = {p.encode() for p in pretokens}
        long = {word for word in words if len(word) > LONG_WORD}
        counts = self._trie(sorted(words - long)) | {word: self._alone(word) for word in long}
        return np.array([counts[p.encode()] for p in pretokens], np.int64)

    def _alone(self, word: bytes) -> int:
        """The count of one long word: first all entries in it are found, then its prefixes are scored."""
        block = Block(np.frombuffer(word, np.uint8), np.array([0]), VALUES_AS_WRITTEN)
        longest = self._lengths[-1]
        scores, counts = [0.0], [0]
        for begin in range(0, len(word), SCANNED):
            found = []
            for length in self._lengths:
                ends = np.arange(max(begin + 1, length), min(begin + SCANNED, len(word)) + 1)
                last = block.hashes(ends - length, ends)
                maybe = self._maybe[last >> np.uint64(44)]
                ends, last = ends[maybe], last[maybe]
                place = np.minimum(np.searchsorted(self._entries, last), len(self._entries) - 1)
                hit = self._entries[place] == last
                found.append((ends[hit], np.full(hit.sum(), length), self._scores[place[hit]]))
            ends, lengths, added = map(np.concatenate, zip(*found))
            order = np.argsort(ends, kind="stable")
            # ``scores`` and ``counts`` begin ``base`` bytes into the word.
            base = begin + 1 - len(scores)
            for end, length, more in zip(ends[order].tolist(), lengths[order].tolist(), added[order].tolist()):
                before = end - length - base
                score, n = scores[before] + more, counts[before] + 1
                if end - base == len(scores):
                    scores.append(score)
                    counts.append(n)
                elif score > scores[-1] or (score == scores[-1] and n < counts[-1]):
                    scores[-1], counts[-1] = score, n
            result = counts[-1]
            scores, counts = scores[-longest:], counts[-longest:]
        return result

    def _trie(self, words: list[bytes]) -> dict[bytes, int]:
        """The counts at the terminal nodes of a trie of distinct sorted ``words``.

        Words in order lie as in a trie: those that share a prefix stand
        together. The trie is walked level by level; a node is the first word
        of such a run, and only there the prefix's score is computed.
        """
        if not words:
            return {}
        block = Block(np.frombuffer(b"".join(words), np.uint8), np.array([0]), VALUES_AS_WRITTEN)
        sizes = np.array([len(word) for word in words])
        starts = np.cumsum(sizes) - sizes
        alive, result = np.arange(len(words)), np.zeros(len(words), np.int64)
        # For each level, the best score and the tokens of every living word's prefix.
        levels = [(np.zeros(len(words)), np.zeros(len(words), np.int64))]
        for depth in range(1, int(sizes.max()) + 1):
            living = sizes[alive] >= depth
            if not living.all():
                alive, levels = alive[living], [(s[living], n[living]) for s, n in levels]
            at = starts[alive]
            prefix = block.hashes(at, at + depth)
            new = np.append(True, prefix[1:] != prefix[:-1])
            ends = at[new] + depth
            best, fewest = np.full(len(ends), -np.inf), np.zeros(len(ends), np.int64)
            for length in self._lengths:
                if length > depth:
                    break
                last = block.hashes(ends - length, ends)
                place = np.minimum(np.searchsorted(self._entries, last), len(self._entries) - 1)
                before, tokens = levels[-length]
                score = np.where(self._entries[place] == last, before[new] + self._scores[place], -np.inf)
                tokens = tokens[new] + 1
                better = (score > best) | ((score == best) & (tokens < fewest))
                best, fewest = np.where(better, score, best), np.where(better, tokens, fewest)
            node = np.cumsum(new) - 1
            levels.append((best[node], fewest[node]))
            del levels[:-self._lengths[-1]]
            ended = sizes[alive] == depth
            result[alive[ended]] = fewest[node][ended]
        return dict(zip(words, result.tolist()))


def _joined(tokens: list[bytes]) -> np.ndarray:
    """The hash of each token."""
    ends = np.cumsum([len(token) for token in tokens])
    block = Block(np.frombuffer(b"".join(tokens), np.uint8), np.array([0]), VALUES_AS_WRITTEN)
    return block.hashes(np.append(0, ends[:-1]), ends)
