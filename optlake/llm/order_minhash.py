"""Fingerprints of texts that are sensitive to edit distance (Order MinHash).

Every k-mer of characters is numbered by its occurrence in the text, so repeats
differ. Each of the fingerprint's lanes draws its own random order of these
numbered k-mers, selects the smallest few, puts them back into text order and
hashes that tuple. The share of equal lanes of two fingerprints estimates how
much of the texts agrees in content and in order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


@dataclass(frozen=True)
class Settings:
    """``kmer`` characters a k-mer, ``chosen`` k-mers a tuple, ``lanes`` tuples a fingerprint."""

    kmer: int = 5
    chosen: int = 2
    lanes: int = 128


GOLDEN = np.uint64(0x9E3779B97F4A7C15)
CELLS_AT_ONCE = 1 << 18


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def numbered_kmers(text: str, kmer: int) -> np.ndarray:
    """32-bit hashes of k-mers with their occurrence numbers, in text order."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    width = min(kmer, len(codes))
    n = len(codes) - width + 1
    grams = codes[:n].copy()
    for offset in range(1, width):
        grams *= GOLDEN
        grams += codes[offset:offset + n]
    grams = mixed(grams + np.uint64(width))
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    if len(first) < n:
        number = np.arange(n) - np.repeat(first, np.diff(first, append=n))
        grams[order] = mixed(ranked + number.astype(np.uint64) * GOLDEN)
    return (grams >> np.uint64(32)).astype(np.uint32)


def lane_factors(lanes: int) -> np.ndarray:
    return (mixed(np.arange(1, lanes + 1, dtype=np.uint64) * GOLDEN) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def fingerprint_text(text: str | None, settings: Settings = Settings()) -> str:
    """Four hex digits a lane. Null and empty texts share one fingerprint of their own."""
    if not text:
        return "0000" * settings.lanes
    kmers = numbered_kmers(text, settings.kmer)
    chosen = min(settings.chosen, len(kmers))
    factors, out = lane_factors(settings.lanes), np.empty(settings.lanes, dtype=np.uint64)
    step = max(1, CELLS_AT_ONCE // len(kmers))
    for start in range(0, settings.lanes, step):
        # An odd factor permutes the 32-bit values, so each lane has an order of its own.
        values = kmers[None, :] * factors[start:start + step, None]
        rows, places = np.arange(len(values)), np.empty((len(values), chosen), dtype=np.int64)
        for i in range(chosen):
            places[:, i] = values.argmin(axis=1)
            values[rows, places[:, i]] = 0xFFFFFFFF
        places.sort(axis=1)
        tuples = np.zeros(len(values), dtype=np.uint64)
        for i in range(chosen):
            tuples = mixed(tuples * GOLDEN + kmers[places[:, i]])
        out[start:start + step] = tuples
    return (out >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprint(text: Column | str, settings: Settings = Settings()) -> Column:
    """Fingerprint of a text column as a hex string; equal texts have equal fingerprints."""
    @pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(text, settings) for text in texts], dtype=object)

    return fingerprints(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of equal lanes of two fingerprints (0 to 1); null if either is null."""
    @pandas_udf("double")
    def shares(left: pd.Series, right: pd.Series) -> pd.Series:
        def share(a, b):
            if a is None or b is None:
                return None
            return float((np.frombuffer(bytes.fromhex(a), dtype=">u2") == np.frombuffer(bytes.fromhex(b), dtype=">u2")).mean())

        return pd.Series([share(a, b) for a, b in zip(left, right)], dtype="float64")

    return shares(one, other)
