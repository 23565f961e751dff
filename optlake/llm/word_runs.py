"""Hashes of words and of runs of consecutive words, for many texts at once.

A word is a run of characters other than blanks, tabs and line breaks (code
points 9 to 13 and 32). Hashes are computed with array operations over the UTF-8
bytes of a block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BYTES_AT_ONCE = 1 << 20
SEPARATOR = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = np.where(SEPARATOR, np.uint64(0), mixed(np.arange(1, 257, dtype=np.uint64) * GOLDEN))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


FACTOR = 0x5851F42D4C957F2D
INVERSE = pow(FACTOR, -1, 1 << 64)
POWERS, INVERSES = powers(FACTOR, 2 * BYTES_AT_ONCE), powers(INVERSE, 2 * BYTES_AT_ONCE)


def pieces(raw: bytes) -> Iterator[tuple[int, bytes]]:
    """A text in pieces of about ``BYTES_AT_ONCE`` bytes, cut before a separator, with their offsets."""
    at = 0
    while len(raw) - at > BYTES_AT_ONCE:
        cut = at + BYTES_AT_ONCE
        while cut < len(raw) and not SEPARATOR[raw[cut]]:
            cut += 1
        yield at, raw[at:cut]
        at = cut
    yield at, raw[at:]


def hash_piece(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    letters = np.frombuffer(raw, dtype=np.uint8)
    up, down = (POWERS, INVERSES) if len(raw) < len(POWERS) else (powers(FACTOR, len(raw)), powers(INVERSE, len(raw)))
    blank = np.concatenate([[True], SEPARATOR[letters], [True]])
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[letters] * up[:len(letters)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def hash_words(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts: the first one's position, all words' hashes, and each word's text within the block."""
    first, block, size = 0, [], 0

    def hashed():
        bounds = np.cumsum([0, *(len(raw) + 1 for raw in block)])
        found = [(words, starts + at) for at, piece in pieces(b" ".join(block)) for words, starts in [hash_piece(piece)]]
        starts = np.concatenate([places for _, places in found])
        return first, np.concatenate([words for words, _ in found]), np.searchsorted(bounds, starts, side="right") - 1

    for i, text in enumerate(texts):
        raw = (text or "").encode()
        if block and size + len(raw) > BYTES_AT_ONCE:
            yield hashed()
            first, block, size = i, [], 0
        block.append(raw)
        size += len(raw) + 1
    if block:
        yield hashed()


def hash_runs(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of the run of ``length`` words that starts at each word (as many as fit)."""
    n = max(len(words) - length + 1, 0)
    out = np.full(n, seed, dtype=np.uint64)
    for offset in range(length):
        out *= GOLDEN
        out += words[offset:offset + n]
    return mixed(out)


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` consecutive values (as many as fit)."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:len(values) - step], values[step:])
        covered += step
    return values
