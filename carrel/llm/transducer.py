"""A sorted vocabulary as a minimal acyclic transducer that gives each term its ordinal.

Terms share the states of their common beginnings and endings. Each arc knows
how many terms come before those behind it, so the sum along a term's path is its place
in the sorted vocabulary. The arcs are plain arrays, which many tasks can map
into memory from one file.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

import numpy as np


def build(terms: Iterable[bytes]) -> np.ndarray:
    """The arcs of the smallest transducer for ``terms``, which come sorted and without repeats.

    Row 0 holds the root and whether it, the empty term, counts. Then, sorted by the first
    number: state * 256 + byte, the state behind it, whether a term ends there,
    and the number of terms before.
    """
    known: dict[tuple, int] = {}
    # For each closed state: how many terms it leads to.
    sizes: list[int] = []
    # The states along the last term: whether a term ends, then bytes and targets in turn.
    path: list[list] = [[False]]

    def close() -> None:
        state = tuple(path.pop())
        if state not in known:
            known[state] = len(known)
            sizes.append(state[0] + sum(sizes[target] for target in state[2::2]))
        if path:
            path[-1].append(known[state])

    last = b""
    for term in terms:
        shared = len(os.path.commonprefix([last, term]))
        while len(path) > shared + 1:
            close()
        for byte in term[shared:]:
            path[-1].append(byte)
            path.append([False])
        path[-1][0] = True
        last = term
    while len(path) > 1:
        close()
    root = tuple(path[0])
    close()
    ends = [state[0] for state in known]
    arcs = [(known[root], root[0], 0, 0)]
    for state, name in known.items():
        before = int(state[0])
        for byte, target in zip(state[1::2], state[2::2]):
            arcs.append((name * 256 + byte, target, ends[target], before))
            before += sizes[target]
    return np.array(arcs, np.int64)


class Transducer:
    """Looks terms up in the arcs that :func:`build` gives."""

    def __init__(self, arcs: np.ndarray):
        self._root, self._empty = int(arcs[0, 0]), bool(arcs[0, 1])
        self._keys, self._targets, self._ends, self._before = arcs[1:].T

    def ordinals(self, terms: list[bytes]) -> np.ndarray:
        """The ordinals of ``terms`` from 0, or -1 for those outside the vocabulary.

        All terms take each step together.
        """
        data = np.frombuffer(b"".join(terms), np.uint8)
        lengths = np.fromiter(map(len, terms), np.int64, len(terms))
        starts = np.cumsum(lengths) - lengths
        found = np.where((lengths == 0) & self._empty, 0, -1)
        going, state, ordinal, step = np.flatnonzero(lengths), self._root, np.zeros(len(terms), np.int64), 0
        state = np.full(len(going), self._root)
        while len(going) and len(self._keys):
            key = state * 256 + data[starts[going] + step]
            arc = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            known = self._keys[arc] == key
            going, arc = going[known], arc[known]
            ordinal[going] += self._before[arc]
            step += 1
            over = lengths[going] == step
            accepted = over & (self._ends[arc] == 1)
            found[going[accepted]] = ordinal[going[accepted]]
            going, state = going[~over], self._targets[arc[~over]]
        return found

    def term(self, ordinal: int) -> bytes:
        """The term with this ordinal."""
        state, out, ends = self._root, bytearray(), self._empty
        while ordinal or not ends:
            first, last = np.searchsorted(self._keys, [state * 256, state * 256 + 256])
            arc = first + int(np.searchsorted(self._before[first:last], ordinal, "right")) - 1
            out.append(int(self._keys[arc]) % 256)
            ordinal -= int(self._before[arc])
            state, ends = int(self._targets[arc]), bool(self._ends[arc])
        return bytes(out)
