"""Byte-level BPE encoding and decoding with a public vocabulary file.

Words are cut by the vocabulary family's split pattern. Inside a word, a segment
tree over the ranks of adjacent pairs yields the leftmost pair of the lowest
rank at its root; a merge changes three leaves, so a word of n bytes takes
O(n log n) steps however long it is. Words of ordinary length are merged many at a
time, one row of arrays each. Each Python worker remembers the words it has encoded,
up to a fixed number.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def latin_pattern() -> str:
    """SPLIT_PATTERN for texts within Latin-1, its classes spelled out so that the faster ``re`` can run it."""
    letters, numbers, blanks = ("".join(re.escape(chr(code)) for code in range(256) if regex.fullmatch(kind, chr(code)))
                                for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return (rf"'(?:s|t|re|ve|m|ll|d)| ?[{letters}]+| ?[{numbers}]+| ?[^{blanks}{letters}{numbers}]+"
            rf"|[{blanks}]+(?![^{blanks}])|[{blanks}]+")


ID_BITS = 20
ID_MASK = (1 << ID_BITS) - 1
NO_PAIR = 1 << 62
WORDS_REMEMBERED = 400_000
LONGEST_ROW = 64
CHARS_AT_ONCE = 1 << 20


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    out, extra = [], 256
    for byte in range(256):
        if byte in visible:
            out.append(chr(byte))
        else:
            out.append(chr(extra))
            extra += 1
    return out


class BytePairCodec:
    """Encoder and decoder of one vocabulary file (tokenizers JSON, byte-level BPE)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
        alphabet = byte_alphabet()
        self.first_ids = [vocabulary[char] for char in alphabet]
        self.pairs = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            key = vocabulary[left] << ID_BITS | vocabulary[right]
            self.pairs.setdefault(key, rank << ID_BITS | vocabulary[left + right])
        self.pair_keys = np.array(sorted(self.pairs), dtype=np.int64)
        self.pair_values = np.array([self.pairs[key] for key in self.pair_keys.tolist()], dtype=np.int64)
        byte_of = {char: byte for byte, char in enumerate(alphabet)}
        self.token_bytes = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, number in vocabulary.items():
            known = all(char in byte_of for char in token)
            self.token_bytes[number] = bytes(byte_of[c] for c in token) if known else token.encode()
        for token, number in special.items():
            self.token_bytes[number] = token.encode()
        self.special = {token: np.uint32(number).tobytes() for token, number in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if special else None
        self.words, self.latin_words = regex.compile(SPLIT_PATTERN), re.compile(latin_pattern())
        self.known: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges until no adjacent pair of ``symbols`` can be merged."""
        n = len(symbols)
        if n < 2:
            return symbols
        pairs = self.pairs
        size = 1 << (n - 1).bit_length()
        tree = [NO_PAIR] * (2 * size)
        for i in range(n - 1):
            tree[size + i] = pairs.get(symbols[i] << ID_BITS | symbols[i + 1], NO_PAIR)
        for i in range(size - 1, 0, -1):
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left <= right else right
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(leaf: int, value: int) -> None:
            node = size + leaf
            tree[node] = value
            while node > 1:
                node >>= 1
                left, right = tree[2 * node], tree[2 * node + 1]
                best = left if left <= right else right
                if tree[node] == best:
                    return
                tree[node] = best

        while (best := tree[1]) != NO_PAIR:
            node = 1
            while node < size:
                node *= 2
                if tree[node] != best:
                    node += 1
            i = node - size
            j = following[i]
            after = following[j]
            symbols[i], symbols[j] = best & ID_MASK, -1
            following[i] = after
            put(j, NO_PAIR)
            if after < n:
                previous[after] = i
                put(i, pairs.get(symbols[i] << ID_BITS | symbols[after], NO_PAIR))
            else:
                put(i, NO_PAIR)
            before = previous[i]
            if before >= 0:
                put(before, pairs.get(symbols[before] << ID_BITS | symbols[i], NO_PAIR))
        return [symbol for symbol in symbols if symbol >= 0]

    def merge_rows(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Merge many short words in place: a row of ``symbols`` each, -1 where a symbol was merged away."""
        rows, size = symbols.shape
        keys, values = self.pair_keys, self.pair_values

        def pair(left: np.ndarray, right: np.ndarray, there: np.ndarray) -> np.ndarray:
            wanted = left << ID_BITS | right
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(there & (keys[at] == wanted), values[at], NO_PAIR)

        tree = np.full((rows, 2 * size), NO_PAIR, dtype=np.int64)
        tree[:, size:-1] = pair(symbols[:, :-1], symbols[:, 1:], np.arange(1, size) < lengths[:, None])
        level = size // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        following = np.tile(np.arange(1, size + 1), (rows, 1))
        previous = np.tile(np.arange(-1, size - 1), (rows, 1))
        flat, going = tree.reshape(-1), np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(going):
            base, best, node = going * (2 * size), tree[going, 1], np.ones(len(going), dtype=np.int64)
            for _ in range(size.bit_length() - 1):
                node *= 2
                node += flat[base + node] != best
            i = node - size
            j = following[going, i]
            after = following[going, j]
            symbols[going, i], symbols[going, j] = best & ID_MASK, -1
            following[going, i] = after
            inside = after < lengths[going]
            previous[going[inside], after[inside]] = i[inside]
            before = previous[going, i]
            merged, after = symbols[going, i], np.minimum(after, size - 1)
            flat[base + size + j] = NO_PAIR
            flat[base + node] = pair(merged, symbols[going, after], inside)
            held = before >= 0
            before = np.where(held, before, i)
            flat[base + size + before] = np.where(held, pair(symbols[going, before], merged, held), flat[base + node])
            paths = [size + j, node, size + before]
            for _ in range(size.bit_length() - 1):
                for k, path in enumerate(paths):
                    path = paths[k] = path >> 1
                    flat[base + path] = np.minimum(flat[base + 2 * path], flat[base + 2 * path + 1])
            going = going[tree[going, 1] != NO_PAIR]

    def encode_words(self, words: list[str]) -> None:
        """Add words to those remembered."""
        first, raw = np.array(self.first_ids, dtype=np.int64), [word.encode() for word in words]
        lengths = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        for i in np.flatnonzero(lengths > LONGEST_ROW).tolist():
            self.known[words[i]] = np.array(self.merge(first[list(raw[i])].tolist()), dtype="<u4").tobytes()
        size = 2
        while size <= LONGEST_ROW:
            chosen = np.flatnonzero((lengths <= size) & (lengths > (size // 2 if size > 2 else 0)))
            if len(chosen):
                own, text = lengths[chosen], b"".join(raw[i] for i in chosen.tolist())
                symbols = np.full((len(chosen), size), -1, dtype=np.int64)
                symbols[np.arange(size) < own[:, None]] = first[np.frombuffer(text, dtype=np.uint8)]
                self.merge_rows(symbols, own)
                left = symbols >= 0
                ids = symbols[left].astype("<u4").tobytes()
                ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
                self.known.update(zip([words[i] for i in chosen.tolist()], map(ids.__getitem__, map(slice, [0, *ends[:-1]], ends))))
            size *= 2

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.words.findall(text)
        return self.latin_words.findall(text)

    def encode_plain(self, texts: list[str]) -> list[bytes]:
        """Token ids of texts without special tokens."""
        out, at = [], 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (end == at or size + len(texts[end]) <= CHARS_AT_ONCE):
                size += len(texts[end])
                end += 1
            split = [self.split(text) for text in texts[at:end]]
            if len(self.known) > WORDS_REMEMBERED:
                self.known.clear()
            self.encode_words(list(set().union(*split).difference(self.known)))
            out += [b"".join(map(self.known.__getitem__, words)) for words in split]
            at = end
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        parts = [self.special_pattern.split(text) if self.special_pattern and text else [text or ""] for text in texts]
        plain = iter(self.encode_plain([part for own in parts for part in own if part not in self.special]))
        return [b"".join(self.special[part] if part in self.special else next(plain) for part in own) for own in parts]

    def decode(self, ids: bytes | None) -> str:
        numbers = np.frombuffer(ids or b"", dtype="<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def codec(path: str) -> BytePairCodec:
    """One codec per Python worker and file."""
    return BytePairCodec(path)


def encode(text: Column | str, tokenizer_file: str) -> Column:
    """Token ids of a text column as binary, four little-endian bytes an id.

    Equal to ``Tokenizer.encode(text, add_special_tokens=False)``: a special
    token's string inside a text becomes that token. Null and empty texts give
    an empty value.
    """
    @pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        own = codec(tokenizer_file)
        return pd.Series(own.encode(texts.tolist()), dtype=object)

    return encoded(text)


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """Text of a column made by ``encode``; null gives an empty text.

    Ids cut inside a character give the replacement character there.
    """
    @pandas_udf("string")
    def decoded(values: pd.Series) -> pd.Series:
        own = codec(tokenizer_file)
        return pd.Series([own.decode(value) for value in values], dtype=object)

    return decoded(ids)
