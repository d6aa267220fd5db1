"""Byte-pair encoding with a cache of encoded words.

The split pattern of the vocabulary never joins what a single space between
two other characters parts: the space always goes to the word behind it. So a
text may be cut there, and each distinct word be encoded once per cache.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
           r"""|\s+(?!\S)|\s+""")
_CACHED_WORDS = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The entries of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def new_words(texts: list[str], known: dict) -> list[str]:
    """The distinct words behind a space that ``known`` lacks; empties it first when it is full.

    Words with white space at an edge (or empty ones, between two spaces) could
    share it with the space before them. They are set to None there instead.
    """
    if len(known) > _CACHED_WORDS:
        known.clear()
    found = set()
    for text in texts:
        found.update(text.split(" ")[1:])
    found.difference_update(known)
    odd = [word for word in found if not word or word[0].isspace() or word[-1].isspace()]
    known.update(dict.fromkeys(odd))
    return list(found.difference(odd))


def byte_values() -> dict[str, int]:
    """Which byte each letter of a vocabulary file stands for.

    Visible Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """Encodes texts to the ids that ``tokenizers`` gives them with a vocabulary file, without added tokens.

    Most text takes a faster path to the same ids. ``tokenizers`` itself encodes texts that hold
    strings of special tokens, which become those tokens, or very long runs of white space.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        special = self._tokenizer.get_added_tokens_decoder()
        values = byte_values()
        ranks = {bytes(values[c] for c in token): rank for token, rank in self._tokenizer.get_vocab().items()
                 if rank not in special}
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                         mergeable_ranks=ranks).encode_ordinary
        self._unusual = re.compile("|".join([r"\s{1000}", *(re.escape(t.content) for t in special.values())]))
        self.size = self._tokenizer.get_vocab_size()
        self._begins_word = np.zeros(self.size, bool)
        self._begins_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self._words: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as little-endian 32-bit numbers."""
        words = new_words(texts, self._words)
        if words:
            ids = self._whole(" " + " ".join(words))
            at = np.append(np.flatnonzero(self._begins_word[ids]), len(ids)) * 4
            raw, at = ids.tobytes(), at.tolist()
            self._words.update(zip(words, (raw[a:b] for a, b in zip(at, at[1:])), strict=True))
        known = self._words
        for text in texts:
            first, _, rest = text.partition(" ")
            parts = [known[word] for word in rest.split(" ")] if _ else []
            if None in parts or not first or first[-1].isspace():
                yield self._whole(text)
            else:
                yield np.frombuffer(self._whole(first).tobytes() + b"".join(parts), "<u4")

    def _whole(self, text: str) -> np.ndarray:
        if self._unusual.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self._encode(text), "<u4")
