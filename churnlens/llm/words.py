"""Fingerprints of words and word windows over whole batches of texts, in numpy."""

from __future__ import annotations

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RNG = np.random.default_rng(7)
# Two independent hashes together make a 128-bit fingerprint.
_BYTES = _RNG.integers(1, 2**63, size=(2, 256), dtype=np.uint64)
_BASES = (np.uint64(0x2545F4914F6CDD1D), np.uint64(0x5851F42D4C957F2D))
# Words hashed at a time, so that the helper arrays stay in the processor's cache.
_PIECE = 50_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number scrambled so that every input bit affects every output bit."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _piece_hashes(words: list[bytes]) -> list[np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(b"".join(words), np.uint8)
    place = (np.arange(len(data), dtype=np.int64) - np.repeat(starts, lengths)).astype(np.uint64)
    with np.errstate(over="ignore"):
        return [mixed(np.add.reduceat(mixed(_BYTES[n][data] + place * _BASES[n]), starts)) for n in range(2)]


def word_hashes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each (non-empty) word; words of any length count whole."""
    pieces = [_piece_hashes(words[i:i + _PIECE]) for i in range(0, len(words), _PIECE)]
    return tuple(np.concatenate([np.empty(0, np.uint64), *[p[n] for p in pieces]]) for n in range(2))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive word hashes, in order."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            out = mixed(out * _MIX + hashes[k:k + count])
    return out


def texts_together(ids: list, texts: list[bytes | None], size: int = 1 << 20):
    """Groups of (ids, word lists) of about ``size`` bytes, to hash many short texts at once."""
    some, lists, held = [], [], 0
    for i, text in zip(ids, texts):
        some.append(i)
        lists.append(text.split() if text else [])
        held += len(text or b"")
        if held >= size:
            yield some, lists
            some, lists, held = [], [], 0
    if some:
        yield some, lists
