"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than the six ASCII white-space characters.
Everything is computed on the texts' shared byte buffer, without a Python
step for each word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_SOLID = np.ones(256, dtype=bool)
_SOLID[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` bytes."""
    values = _BYTE_VALUES[data] * _powers(_BASE, len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    n = len(data) - size + 1
    return mix((total[size:] - total[:n]) * _powers(_BASE_INVERSE, n))


@dataclass
class Words:
    """Words of consecutive texts: text ``t`` has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray  #: the texts' bytes
    offsets: np.ndarray  #: where each text starts in ``data``, and the end of the last
    solid: np.ndarray  #: which bytes belong to words
    hashes: np.ndarray
    first: np.ndarray

    def count(self) -> np.ndarray:
        return np.diff(self.first)

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def words_of(texts: pa.Array, fold_case: bool) -> Words:
    """The words of ``texts``; ``fold_case`` reads A-Z as a-z.  A missing text has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    solid = _SOLID[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    starts[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * _powers(_BASE, len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    hashes = mix((total[ends] - total[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts])
    return Words(data, offsets, solid, hashes, np.searchsorted(starts, offsets))


def windows(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the first word of each; none crosses texts."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    joined = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        joined = joined * np.uint64(_BASE) + words.hashes[k : k + n]
    text = np.repeat(np.arange(len(words.first) - 1), words.count())
    within = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(joined[within]), within


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles in ascending order, as 63-bit numbers.

    A text of fewer than ``size`` words has one shingle, the whole sequence; a
    text without words has none.
    """
    hashes, at = windows(words, size)
    bounds = np.searchsorted(at, words.first)
    out = []
    for t, n in enumerate(words.count().tolist()):
        if n >= size:
            out.append(np.unique(hashes[bounds[t] : bounds[t + 1]] >> np.uint64(1)))
        else:
            joined = n
            for word in words.hashes[words.first[t] : words.first[t + 1]].tolist():
                joined = (joined * _BASE + word) % 2**64
            out.append(mix(np.array([joined] if n else [], dtype=np.uint64)) >> np.uint64(1))
    return out
