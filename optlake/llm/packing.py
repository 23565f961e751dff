"""Pack documents into training windows beside lexically similar ones.

Documents are tokenised once. Each then looks for its best BM25 neighbour in the whole
table: several rounds sort all documents by a few of their weighty tokens, drawn anew
each time, and compare those that come to lie together on all their tokens. Larger
tables take more rounds, as fewer neighbours come to lie together in each. Documents are
dealt into shards beside the best neighbour found, and each task packs its documents in
blocks of bounded size. A block has a BM25 index over token ids, with document
frequencies and lengths counted over the whole table. The longest unpacked rest of a
document seeds a window; the index returns its unused neighbours, which fill the window
greedily. The last one is cut, and its rest waits for a later window. All this needs only
how often a document holds each token; the tokens themselves are cut last, where they
are stored together with their document.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.llm.bpe import codec
from optlake.llm.tables import materialise
from optlake.llm.word_runs import mixed

END_ID = 0
# Cuts texts like the vocabulary family's pattern; without backtracking, which is faster.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Cuts texts without two blanks in a row alike, and needs no look ahead, which is faster still.
SINGLE_BLANKS_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
# The first two bytes of all blanks beyond ASCII; some other characters share them.
WIDE_BLANKS = [0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380]
DOCUMENTS_AT_ONCE = 128
BYTES_AT_ONCE = 1 << 23
SCORES_AT_ONCE = 1 << 20
WEIGHTS_IN_ROWS = 1 << 22


@dataclass(frozen=True)
class Settings:
    """``rounds`` of the search over all documents compare ``compared`` documents at a time.

    Every 16-fold growth in the number of such groups adds as many rounds again. Tokens
    that more than ``rare`` documents of a group hold are compared by matrix products.
    """

    window: int = 1024
    block_tokens: int = 1 << 21
    rounds: int = 4
    compared: int = 1024
    rare: int = 16
    k1: float = 1.2
    b: float = 0.75


@lru_cache(maxsize=4)
def encoder(tokenizer_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """A compiled encoder of the same vocabulary; ids follow the order of merges in byte-level files."""
    own = codec(tokenizer_file)
    special = {token: int(np.frombuffer(number, "<u4")[0]) for token, number in own.special.items()}
    ranks = {token: number for number, token in enumerate(own.token_bytes) if number not in special.values()}
    return tiktoken.Encoding(os.path.basename(tokenizer_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def blank_pairs() -> np.ndarray:
    """Which pairs of bytes may belong to two blanks in a row."""
    pairs = np.zeros(1 << 16, dtype=bool)
    pairs.reshape(256, 256)[:33, :33] = True
    pairs[WIDE_BLANKS] = True
    return pairs


def possible_blanks(text: bytes) -> np.ndarray:
    """Where two blanks in a row may stand; none is missed."""
    data = np.frombuffer(text, dtype=np.uint8)
    pairs = data[:-1].astype(np.uint16) << 8
    pairs |= data[1:]
    return np.flatnonzero(blank_pairs()[pairs])


def token_ids(text: str, tokenizer_file: str) -> np.ndarray:
    """Token ids of a text. The compiled encoder gives up on very long runs of blanks, which the slower one takes."""
    # In short texts the search for blanks takes longer than it saves.
    single = 10_000 < len(text) <= BYTES_AT_ONCE and not len(possible_blanks(text.encode()))
    chosen = encoder(tokenizer_file, SINGLE_BLANKS_PATTERN) if single else encoder(tokenizer_file)
    try:
        return chosen.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.frombuffer(codec(tokenizer_file).encode([text])[0], dtype="<u4")


@lru_cache(maxsize=2)
def token_sizes(tokenizer_file: str) -> np.ndarray:
    """How many bytes of text each token stands for."""
    return np.array([len(token) for token in codec(tokenizer_file).token_bytes], dtype=np.int32)


def encode_texts(texts: pa.Array, tokenizer_file: str) -> Iterator[np.ndarray]:
    """Token ids of each text, a bounded number of bytes at a time; null is an empty text."""
    texts = pc.fill_null(texts, "")
    part = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BYTES_AT_ONCE
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for first, end in zip(bounds, bounds[1:]):
        if end > first:
            yield from encode_by_words(texts.slice(first, end - first), tokenizer_file)


def encode_by_words(texts: pa.Array, tokenizer_file: str) -> Iterator[np.ndarray]:
    """Token ids of each text; words that are set off by single spaces are encoded once for all texts.

    No token reaches over a space between two words, so a text's ids are those of its
    words, each with the space before it. Texts in which more blanks follow a space, or
    that hold a special token, are encoded by themselves.
    """
    split = pc.split_pattern(texts, " ")
    ends = np.cumsum(pc.list_value_length(split).to_numpy())
    starts = ends - np.diff(ends, prepend=0)
    coded = split.flatten().dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy().copy()
    left_out = len(words)
    # A text's first word has no space before it.
    first = words.take(pa.array(codes[starts])).to_pylist()
    codes[starts] = left_out
    apart = pc.or_(pc.equal(words, ""), pc.utf8_is_space(pc.utf8_slice_codeunits(words, 0, 1))).to_numpy(zero_copy_only=False)
    alone = np.zeros(len(texts), dtype=bool)
    alone[np.searchsorted(ends, np.flatnonzero(np.append(apart, False)[codes]), "right")] = True
    for token in codec(tokenizer_file).special:
        alone |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
    if alone.any():
        codes[np.repeat(alone, ends - starts)] = left_out
    used = np.zeros(left_out + 1, dtype=bool)
    used[codes] = True
    kind = token_type(encoder(tokenizer_file).n_vocab)
    found = word_ids(words, used[:-1], tokenizer_file, kind).take(pa.array(codes))
    _, bounds, ids = found.buffers()
    bounds = np.frombuffer(bounds, np.int64)[np.append(starts, len(codes))] // np.dtype(kind).itemsize
    ids = np.frombuffer(ids or b"", kind)
    known = {word: token_ids(word, tokenizer_file).astype(kind) for word, whole in zip(first, alone.tolist()) if not whole}
    for number, (word, start, end) in enumerate(zip(first, bounds[:-1].tolist(), bounds[1:].tolist())):
        if alone[number]:
            yield token_ids(texts[number].as_py(), tokenizer_file).astype(kind)
        else:
            yield np.concatenate([known[word], ids[start:end]])


def word_ids(words: pa.Array, used: np.ndarray, tokenizer_file: str, kind: str) -> pa.Array:
    """Token ids of each used word with a space before it, as binary; the others and one more element at the end are empty."""
    def joined(chosen: np.ndarray) -> pa.Scalar:
        every = pa.ListArray.from_arrays(pa.array([0, len(chosen)], pa.int32()), words.take(pa.array(chosen)))
        return pc.binary_join(every, " ")[0]

    lengths, chosen = pc.binary_length(words).to_numpy() + 1, np.flatnonzero(used)
    odd = np.zeros(len(chosen), dtype=bool)
    blanks = possible_blanks(b" %b " % joined(chosen).as_buffer().to_pybytes()) if len(chosen) else []
    odd[np.searchsorted(np.cumsum(lengths[chosen]), blanks, "right")] = True
    place, ids, ends = np.zeros(len(words) + 1, dtype=np.int64), [np.empty(0, dtype=kind)], [np.zeros(2, dtype=np.int64)]
    for group in (chosen[~odd], chosen[odd]):
        if len(group):
            own = token_ids(" " + joined(group).as_py(), tokenizer_file)
            # Where each word's tokens end among those of all words, found by their bytes.
            token_ends = np.cumsum(token_sizes(tokenizer_file)[own], dtype=np.int64)
            word_ends = np.searchsorted(token_ends, np.cumsum(lengths[group], dtype=np.int64)) + 1
            place[group] = np.arange(len(group)) + sum(map(len, ends)) - 1
            ends.append(word_ends + ends[-1][-1])
            ids.append(own.astype(kind))
    bounds = np.concatenate(ends) * np.dtype(kind).itemsize
    coded = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(ids))])
    return coded.take(pa.array(place))


def token_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def distinct(numbers: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The distinct numbers, sorted, and how often each occurs, in as few bytes as the largest count needs."""
    ordered = np.sort(numbers, kind="stable")
    change = np.ones(len(ordered) + 1, dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=change[1:-1])
    bounds = change.nonzero()[0]
    counts = bounds[1:] - bounds[:-1]
    return ordered[bounds[:-1]], counts.astype(np.min_scalar_type(counts.max())).tobytes()


def term_counts(batch: pa.RecordBatch, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct tokens of each document and how often it holds them."""
    kind, kinds = np.dtype(kind), {width: np.dtype(f"<u{width}") for width in (1, 2, 4, 8)}
    for terms, counts in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist()):
        held = np.frombuffer(terms, kind)
        yield held, np.frombuffer(counts, kinds[len(counts) // len(held)])


def tokenise(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Rows (row, doc_id, ids, terms, counts): row is unique, ids end with id 0, terms are the distinct ids."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, row = token_type(encoder(tokenizer_file).n_vocab), TaskContext.get().partitionId() << 36
        end = np.array([END_ID], dtype=kind)
        for batch in batches:
            ids, terms, counts = [], [], []
            for own in encode_texts(batch.column("text"), tokenizer_file):
                numbers = np.concatenate([own, end])
                held, n = distinct(numbers)
                ids.append(numbers.tobytes())
                terms.append(held.tobytes())
                counts.append(n)
            yield pa.RecordBatch.from_pydict({
                "row": pa.array(np.arange(row, row + len(ids))), "doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary()),
                "terms": pa.array(terms, pa.binary()), "counts": pa.array(counts, pa.binary())})
            row += len(ids)

    return documents.select("doc_id", "text").mapInArrow(encoded, "row long, doc_id long, ids binary, terms binary, counts binary")


def token_statistics(tokens: DataFrame, vocabulary: int) -> tuple[np.ndarray, float, int]:
    """BM25 inverse document frequency of every token id, mean document length and number of documents."""
    kind = token_type(vocabulary)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        held, length, n = np.zeros(vocabulary, dtype=np.int64), 0, 0
        for batch in batches:
            for terms, counts in term_counts(batch, kind):
                held[terms] += 1
                length, n = length + int(counts.sum()), n + 1
        present = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"token": np.concatenate([present, [-2, -1]]),
                                          "n": np.concatenate([held[present], [length, n]]).astype(np.int64)})

    counts = tokens.select("terms", "counts").mapInArrow(partial, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(vocabulary + 2, dtype=np.int64)
    frequency[counts.token.to_numpy(dtype=np.int64)] = counts.n.to_numpy(dtype=np.int64)
    length, n = frequency[-2:]
    return np.log1p((n - frequency[:-2] + 0.5) / (frequency[:-2] + 0.5)).astype(np.float32), float(length / max(n, 1)), int(n)


def bm25_weights(idf: np.ndarray, counts: np.ndarray, lengths: np.ndarray, mean_length: float, settings: Settings) -> np.ndarray:
    norm = settings.k1 * (1 - settings.b + settings.b * lengths / mean_length)
    return (idf * counts * (settings.k1 + 1) / (counts + norm)).astype(np.float32)


def rare_scores(owner: np.ndarray, weight: np.ndarray, starts: np.ndarray, held: np.ndarray, n: int, most: int) -> np.ndarray:
    """What tokens held by at most ``most`` documents add to the score of each pair of n documents.

    Postings are sorted by token; a token has ``held`` of them from ``starts`` on.
    """
    rare = (held > 1) & (held <= most)
    own = np.flatnonzero(np.repeat(rare, held))
    times = np.repeat(held[rare], held[rare])
    seeds, ends = np.repeat(own, times), np.cumsum(times)
    others = np.arange(len(seeds)) - np.repeat(ends - times, times) + np.repeat(np.repeat(starts[rare], held[rare]), times)
    return np.bincount(owner[seeds] * n + owner[others], weight[others], n * n).reshape(n, n).astype(np.float32)


def best_of(rows: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray], idf: np.ndarray, mean_length: float,
            settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """The best BM25 neighbour of each document among the others, searched with all its tokens, and the score.

    A document may occur several times; it is never its own neighbour.
    """
    n, sizes = len(terms), [len(own) for own in terms]
    owner, token, count = np.repeat(np.arange(n), sizes), np.concatenate(terms), np.concatenate(counts, dtype=np.uint32, casting="unsafe")
    weight = bm25_weights(idf[token], count, np.bincount(owner, count, n)[owner], mean_length, settings)
    order = np.argsort(token, kind="stable")
    owner, token, weight = owner[order], token[order], weight[order]
    starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    held = np.diff(starts, append=len(token))
    scores = rare_scores(owner, weight, starts, held, n, settings.rare)
    common, width = held > settings.rare, 2048
    own, columns = np.repeat(common, held), int(common.sum())
    weight, column = weight[own], np.repeat(np.arange(columns), held[common])
    place = column * n + owner[own]
    for first in range(0, columns, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        dense = np.zeros((2, min(width, columns - first) * n), dtype=np.float32)
        dense[0, place[part] - first * n] = 1
        dense[1, place[part] - first * n] = weight[part]
        seeds, others = dense.reshape(2, -1, n)
        scores += seeds.T @ others
    scores[rows[:, None] == rows] = -1
    best = scores.argmax(axis=1)
    return best, scores[np.arange(n), best]


def best_neighbours(tokens: DataFrame, n: int, idf: np.ndarray, mean_length: float, settings: Settings) -> DataFrame:
    """Rows (row, best): the best neighbour found for each of n documents among all others.

    Each pass of a few rounds is written before the next starts, so that only one
    pass's copies of the documents are on disk at a time.
    """
    passes = max(1, math.ceil(math.log(max(n / settings.compared, 1), 16)))
    found = [materialise(search_pass(tokens, number, idf, mean_length, settings), "neighbours-of-pass") for number in range(passes)]
    return (reduce(DataFrame.unionByName, found).groupBy("row").agg(F.max(F.struct("score", "best")).alias("found"))
            .select("row", "found.best"))


def draw(terms: Sequence[np.ndarray], counts: Sequence[np.ndarray], waits: np.ndarray, idf: np.ndarray, mean_length: float,
         settings: Settings) -> np.ndarray:
    """A key for each document and round: the three tokens whose waits, divided by their weights, are shortest."""
    sizes = np.array([len(held) for held in terms])
    starts, token, count = np.cumsum(sizes) - sizes, np.concatenate(terms), np.concatenate(counts, dtype=np.uint32, casting="unsafe")
    weight = bm25_weights(idf[token], count, np.repeat(np.add.reduceat(count, starts, dtype=np.int64), sizes), mean_length, settings)
    keys = np.zeros((len(terms), len(waits)), dtype=np.int64)
    for number, wait in enumerate(waits):
        times = wait[token] / weight
        for shift in (40, 20, 0):
            least = np.minimum.reduceat(times, starts)
            places = np.flatnonzero(times == np.repeat(least, sizes))
            first = places[np.searchsorted(places, starts)]
            keys[:, number] |= np.where(np.isfinite(least), (token[first].astype(np.int64) & 0xFFFFF) << shift, 0)
            times[first] = np.inf
    return keys


def search_pass(tokens: DataFrame, number: int, idf: np.ndarray, mean_length: float, settings: Settings) -> DataFrame:
    """Rows (row, best, score): the best neighbour of each document in each round of a pass.

    Every round draws three tokens of each document, likelier the more they weigh, by
    an order of tokens that all documents share. So documents with the same weighty
    tokens often draw alike and are compared, wherever they are stored.
    """
    vocabulary = len(idf)
    kind, size = token_type(vocabulary), vocabulary * settings.rounds
    numbers = np.arange(1, size + 1, dtype=np.uint64) + np.uint64(number * size)
    waits = -np.log(((mixed(numbers) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53).reshape(settings.rounds, vocabulary)

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.empty((0, settings.rounds), dtype=np.int64)]
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                terms, counts = zip(*term_counts(batch.slice(first, DOCUMENTS_AT_ONCE), kind))
                keys.append(draw(terms, counts, waits, idf, mean_length, settings))
            bounds = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * settings.rounds)
            yield pa.RecordBatch.from_pydict({"keys": pa.ListArray.from_arrays(bounds, np.concatenate(keys).ravel()),
                                              **{name: batch.column(name) for name in ("row", "terms", "counts")}})

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, terms, counts in groups(batches):
            rows = np.array(rows)
            best, scores = best_of(rows, terms, counts, idf, mean_length, settings)
            found = scores > 0
            yield pa.RecordBatch.from_pydict({"row": rows[found], "best": rows[best[found]], "score": scores[found]})

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray], list[np.ndarray]]]:
        rows, terms, counts = [], [], []
        for batch in batches:
            for row, (held, n) in zip(batch.column("row").to_pylist(), term_counts(batch, kind)):
                rows.append(row)
                terms.append(held)
                counts.append(n)
                if len(rows) == settings.compared:
                    yield rows, terms, counts
                    rows, terms, counts = [], [], []
        if rows:
            yield rows, terms, counts

    return (tokens.select("row", "terms", "counts").mapInArrow(drawn, "keys array<long>, row long, terms binary, counts binary")
            .select(F.posexplode("keys").alias("round", "key"), "row", "terms", "counts")
            .repartitionByRange("round", "key", "row").sortWithinPartitions("round", "key", "row").select("row", "terms", "counts")
            .mapInArrow(compared, "row long, best long, score float"))


def beside_neighbours(best: DataFrame) -> DataFrame:
    """Rows (row, place): sorted by place, documents lie beside their best neighbours, and these beside theirs.

    Best neighbours form trees; of two that are each other's best, the smaller row is the
    root. A place names the document's ancestors, the furthest first. A document that is
    nobody's best neighbour takes the place of its own.
    """
    other = best.select(F.col("row").alias("best"), F.col("best").alias("next"))
    root = (F.col("next") == F.col("row")) & (F.col("row") < F.col("best"))
    above = materialise(best.join(other, "best", "left").select("row", F.when(root, F.col("row")).otherwise(F.col("best")).alias("above")),
                        "best-neighbours")
    chosen = best.select(F.col("best").alias("row")).distinct().withColumn("chosen", F.lit(True))
    places = above.join(chosen, "row", "left").select("row", F.when(F.col("chosen"), F.col("row")).otherwise(F.col("above")).alias("p0"))
    for level in range(3):
        step = above.select(F.col("row").alias(f"p{level}"), F.col("above").alias(f"p{level + 1}"))
        places = places.join(step, f"p{level}", "left").withColumn(f"p{level + 1}", F.coalesce(f"p{level + 1}", f"p{level}"))
    return places.select("row", F.struct("p3", "p2", "p1", "p0").alias("place"))


class Index:
    """BM25 index over a block of documents.

    The most common tokens have a row of weights each, which matrix products add up for
    many seeds at once; the others have postings.
    """

    def __init__(self, documents: list[np.ndarray], idf: np.ndarray, mean_length: float, settings: Settings):
        lengths = np.array([len(ids) for ids in documents])
        keys = np.repeat(np.arange(len(documents), dtype=np.int64), lengths) << 32 | np.concatenate(documents).astype(np.int64)
        keys.sort(kind="stable")
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        count, keys = np.diff(first, append=len(keys)), keys[first]
        owner, token = keys >> 32, keys & 0xFFFFFFFF
        weight = bm25_weights(idf[token], count, lengths[owner], mean_length, settings)
        self.n = len(documents)
        self.bounds = np.searchsorted(owner, np.arange(self.n + 1))
        self.tokens = token
        held, rows = np.bincount(token, minlength=len(idf)), WEIGHTS_IN_ROWS // self.n
        least = np.partition(held, -rows - 1)[-rows - 1] if rows < len(held) else 0
        common = held > min(max(least, self.n // 64), self.n // 8)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.weights = np.zeros((int(common.sum()), self.n), dtype=np.float32)
        dense = common[token]
        self.weights[self.column[token[dense]], owner[dense]] = weight[dense]
        owner, token, weight = owner[~dense], token[~dense], weight[~dense]
        by_token = np.argsort(token.astype(np.min_scalar_type(len(idf))), kind="stable")
        self.posting_owners, self.posting_weights = owner[by_token], weight[by_token]
        self.postings = np.searchsorted(token[by_token], np.arange(len(idf) + 1))
        self.scored: dict[int, np.ndarray] = {}

    def score(self, seeds: list[int]) -> None:
        """Score all documents for these seeds, and forget the scores for others."""
        spans = [self.tokens[self.bounds[seed]:self.bounds[seed + 1]] for seed in seeds]
        tokens, own = np.concatenate(spans), np.repeat(np.arange(len(seeds)), [len(span) for span in spans])
        columns = self.column[tokens]
        common = columns >= 0
        held = np.zeros((len(seeds), len(self.weights)), dtype=np.float32)
        held[own[common], columns[common]] = 1
        scores = held @ self.weights
        own, tokens = own[~common] * self.n, tokens[~common]
        first = self.postings[tokens]
        sizes = self.postings[tokens + 1] - first
        ends = np.cumsum(sizes)
        parts = np.flatnonzero(np.diff(ends // SCORES_AT_ONCE, prepend=0, append=-1))
        for a, b in zip([0, *parts.tolist()], parts.tolist()):
            if b > a:
                size = sizes[a:b]
                found = np.arange(size.sum()) + np.repeat(first[a:b] - np.cumsum(size) + size, size)
                added = np.bincount(np.repeat(own[a:b], size) + self.posting_owners[found], self.posting_weights[found], scores.size)
                scores += added.reshape(scores.shape).astype(np.float32)
        self.scored = dict(zip(seeds, scores))

    def neighbours(self, seed: int, used: np.ndarray, most: int | None = None) -> np.ndarray:
        """Unused documents that share any token with the seed, best first; about the ``most`` best ones, if given."""
        if seed not in self.scored:
            self.score([seed])
        scores = np.where(used, 0, self.scored[seed])
        least = np.partition(scores, -most)[-most] if most and most < self.n else 0
        found = np.flatnonzero((scores > 0) & (scores >= least))
        return found[np.argsort(-scores[found], kind="stable")]


def pack_block(documents: list[np.ndarray], idf: np.ndarray, mean_length: float, settings: Settings) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (document, start, length); all but the last window are full."""
    windows, size = [], settings.window
    start, rest = [], []
    for number, ids in enumerate(documents):
        whole = len(ids) // size * size
        windows += [[(number, at, size)] for at in range(0, whole, size)]
        start.append(whole)
        rest.append(len(ids) - whole)
    index = Index(documents, idf, mean_length, settings)
    used = np.array(rest) == 0
    waiting = np.argsort(-np.array(rest), kind="stable").tolist()[::-1]
    ahead = min(max(SCORES_AT_ONCE // len(documents), 1), 64)
    current: list[tuple[int, int, int]] = []
    room = size

    def place(number: int) -> None:
        nonlocal current, room
        taken = min(room, rest[number])
        current.append((number, start[number], taken))
        start[number] += taken
        rest[number] -= taken
        room -= taken
        if not rest[number]:
            used[number] = True
        if not room:
            windows.append(current)
            current, room = [], size

    while waiting:
        seed = waiting[-1]
        if used[seed]:
            waiting.pop()
            continue
        place(seed)
        if current and seed not in index.scored:
            unused = [number for number in waiting[-2 * ahead:] if not used[number]]
            index.score([seed, *unused[-ahead:]])
        for most in (32, None):
            for other in index.neighbours(seed, used, most).tolist() if current else []:
                place(other)
                if not current:
                    break
    return windows + [current] * bool(current)


def split_at_powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a partly filled window into sequences whose lengths are powers of two, which need no padding."""
    left, out = sum(length for _, _, length in pieces), []
    pieces = pieces[::-1]
    while left:
        room, own = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            number, start, length = pieces.pop()
            taken = min(room, length)
            own.append((number, start, taken))
            room -= taken
            if taken < length:
                pieces.append((number, start + taken, length - taken))
        out.append(own)
    return out


def pack(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         settings: Settings = Settings()) -> DataFrame:
    """One row per piece of a document, in sequences of at most ``settings.window`` tokens.

    Columns: doc_id, start (the document's tokens before the piece), length, ids
    (the piece's token ids, four little-endian bytes each), doc_tokens (with the id 0
    that ends every document), sequence_id, offset (place in the sequence). Null and
    empty texts are just that id. Each row is a document of its own, also if ids repeat
    or are null. Sequences are full, but for a few at the end of each block, whose
    lengths are powers of two.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    tokens = materialise(tokenise(texts, tokenizer_file), "tokens")
    vocabulary = encoder(tokenizer_file).n_vocab
    idf, mean_length, n = token_statistics(tokens, vocabulary)
    kind = token_type(vocabulary)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        for rows, block in blocks(batches):
            windows = pack_block(block, idf, mean_length, settings)
            last = windows.pop()
            pieces = []
            for window in windows + split_at_powers_of_two(last):
                offset = 0
                for number, start, length in window:
                    pieces.append((rows[number], start, length, sequence, offset))
                    offset += length
                sequence += 1
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in zip(*pieces)],
                                             names=["row", "start", "length", "sequence_id", "offset"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
        """Rows and their tokens, sorted."""
        rows, block, size = [], [], 0
        for batch in batches:
            for row, (terms, counts) in zip(batch.column("row").to_pylist(), term_counts(batch, kind)):
                rows.append(row)
                block.append(np.repeat(terms, counts))
                size += len(block[-1])
                if size >= settings.block_tokens:
                    yield rows, block
                    rows, block, size = [], [], 0
        if block:
            yield rows, block

    def widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.frombuffer(piece, dtype=kind).astype("<u4").tobytes() for piece in batch.column("ids").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))

    best = materialise(best_neighbours(tokens, n, idf, mean_length, settings), "found-neighbours")
    placed = tokens.select("row", "terms", "counts").join(beside_neighbours(best), "row", "left")
    pieces = materialise(placed.repartitionByRange("place", "row").sortWithinPartitions("place", "row").select("row", "terms", "counts")
                         .mapInArrow(packed, "row long, start long, length long, sequence_id long, offset long"), "pieces")
    width = np.dtype(kind).itemsize
    cut = F.substring("ids", (F.col("start") * width + 1).cast("int"), (F.col("length") * width).cast("int"))
    return (tokens.select("row", "doc_id", "ids").join(pieces, "row")
            .select("doc_id", "start", "length", cut.alias("ids"), F.expr(f"octet_length(ids) div {width}").alias("doc_tokens"), "sequence_id", "offset")
            .mapInArrow(widened, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"))
