"""Word hashes of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np

_AT_ONCE = 1 << 20  # bytes hashed together
_BASE = 0x9E3779B97F4A7C15  # odd, so its powers never vanish
_is_word = np.zeros(256, bool)
_is_word[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
_is_word[128:] = True  # every character beyond ASCII
_value = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
_powers = np.cumprod(np.full(1 << 12, _BASE, np.uint64), dtype=np.uint64)


def _hash_part(part: np.ndarray, stem: int | None) -> np.ndarray:
    inside = _is_word[part]
    edge = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    letters = part[inside]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = _value[letters] * _powers[place & (len(_powers) - 1)]
    if stem is not None:
        values[place >= stem] = 0
    return np.add.reduceat(values, first)


def word_hashes(text: str | None, stem: int | None = None) -> np.ndarray:
    """A 64-bit hash for each lower-cased word (run of letters and digits) of ``text``, in order.

    With ``stem``, only each word's first ``stem`` bytes count.
    """
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    found = []
    while len(data):
        end = len(data)
        if end > _AT_ONCE:  # cut where no word is cut, if there is such a place
            gaps = np.flatnonzero(~_is_word[data[_AT_ONCE:]])
            end = _AT_ONCE + int(gaps[0]) if len(gaps) else end
        found.append(_hash_part(data[:end], stem))
        data = data[end:]
    return np.concatenate(found) if found else np.zeros(0, np.uint64)
