"""Rank all documents for each of many short items by the words they share.

Nothing is indexed. The distinct terms of the items form an Aho-Corasick automaton,
each between two blanks so that only whole words match, which every task runs over its
texts. A first scan counts in how many documents each term occurs; a second one turns
the matches of each document into the scores of all items that hold the terms, and
keeps the best documents of each item. Items are searched in groups of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Everything else in ASCII separates words; all other characters, whose UTF-8 bytes are above 127, belong to them.
IN_WORDS = set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") | set(range(128, 256))
PLAIN = bytes(byte if byte in IN_WORDS else 32 for byte in range(256)).lower()
NO_ID = np.iinfo(np.int64).max
CELLS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class Settings:
    """``best`` documents an item. A group is full with ``group_items`` items, or ``group_terms`` terms counted for each item."""

    best: int = 10
    group_items: int = 1 << 13
    group_terms: int = 1 << 20


def plain(text: str | None) -> bytes:
    """The words of a text, A to Z in lower case, with blanks between and around them."""
    return b" " + (text or "").encode().translate(PLAIN) + b" "


@dataclass(frozen=True)
class Terms:
    """Terms of a group of items; the items of term t are ``items[bounds[t]:bounds[t + 1]]``."""

    automaton: ahocorasick.Automaton
    items: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(groups: list[set[bytes]]) -> Terms:
        held: dict[bytes, list[int]] = {}
        for item, terms in enumerate(groups):
            for term in terms:
                held.setdefault(term, []).append(item)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for number, term in enumerate(held):
            automaton.add_word(f" {term.decode('latin-1')} ", number)
        automaton.make_automaton()
        return Terms(automaton, np.concatenate([np.array(own, dtype=np.int64) for own in held.values()]),
                     np.cumsum([0, *map(len, held.values())]))

    def found_in(self, words: bytes) -> Counter[int]:
        """How often each term occurs; words are decoded byte by byte, as the terms were."""
        return Counter(map(itemgetter(1), self.automaton.iter(words.decode("latin-1"))))


def item_groups(items: DataFrame, settings: Settings) -> Iterator[tuple[list, list[set[bytes]]]]:
    """Ids and terms of the items that have terms, a bounded number at a time. Rows with equal ids are one item."""
    ids, groups, size = [], [], 0
    rows = items.where("text IS NOT NULL").distinct().orderBy("item_id").toLocalIterator()
    for item_id, own in groupby(rows, itemgetter(0)):
        terms = {term for _, text in own for term in plain(text).split()}
        if not terms:
            continue
        if ids and (len(ids) == settings.group_items or size + len(terms) > settings.group_terms):
            yield ids, groups
            ids, groups, size = [], [], 0
        ids.append(item_id)
        groups.append(terms)
        size += len(terms)
    if ids:
        yield ids, groups


def term_statistics(texts: DataFrame, shared, n_terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms with repeats, and the documents that hold each of the items' terms."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, holding, documents, length = shared.value, np.zeros(n_terms, dtype=np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = plain(text)
                n = len(words.split())
                documents, length = documents + (n > 0), length + n
                holding[np.fromiter(terms.found_in(words), dtype=np.int64)] += 1
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.concatenate([[-2, -1], held]), "n": np.concatenate([[documents, length], holding[held]])})

    out = np.zeros(n_terms + 2, dtype=np.int64)
    for term, n in texts.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return int(out[-2]), int(out[-1]), out[:-2]


def best_of(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best rows of each item: highest scores first, then smallest ids."""
    order = np.lexsort((ids, -scores, items))
    items = items[order]
    place = np.arange(len(items)) - np.searchsorted(items, items)
    order = order[place < best]
    return items[place < best], ids[order], scores[order]


def best_documents(texts: DataFrame, shared, weights: np.ndarray, n_items: int, documents: int, length: int, best: int) -> DataFrame:
    """Rows (item, doc_id, score): for each item the best documents of every partition."""
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        kept = tuple(np.empty(0, dtype=np.int64) for _ in range(3))
        least = np.zeros(n_items, dtype=np.int64)
        for ids, owners, found, values in scored(batches, terms):
            sizes = terms.bounds[found + 1] - terms.bounds[found]
            place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(terms.bounds[found], sizes)
            cells = np.zeros(len(ids) * n_items, dtype=np.int64)
            np.add.at(cells, np.repeat(owners, sizes) * n_items + terms.items[place], np.repeat(values, sizes))
            cells = cells.reshape(len(ids), n_items)
            row, item = np.nonzero((cells > 0) & (cells >= least))
            kept = best_of(*(np.concatenate(both) for both in zip(kept, (item, ids[row], cells[row, item]))), best)
            full = np.flatnonzero(np.bincount(kept[0], minlength=n_items) == best)
            least[full] = kept[2][np.searchsorted(kept[0], full, side="right") - 1]
        yield pa.RecordBatch.from_pydict(dict(zip(("item", "doc_id", "score"), kept)))

    def scored(batches: Iterator[pa.RecordBatch], terms: Terms) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Some documents at a time: their ids, then owner, term and score of every term found."""
        ids, counts, lengths = [], [], []

        def values():
            sizes = [len(own) for own in counts]
            owners, total = np.repeat(np.arange(len(ids)), sizes), sum(sizes)
            found = np.fromiter((term for own in counts for term in own), dtype=np.int64, count=total)
            tf = np.fromiter((n for own in counts for n in own.values()), dtype=np.int64, count=total)
            m = 100 - 90 + 90 * np.array(lengths, dtype=np.int64) * documents // length
            return np.array(ids, dtype=np.int64), owners, found, weights[found] * (1_000_000_000 * tf // (1000 * tf + 8 * m[owners]))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = plain(text)
                own = terms.found_in(words)
                if not own:
                    continue
                ids.append(NO_ID if doc_id is None else doc_id)
                counts.append(own)
                lengths.append(len(words.split()))
                if len(ids) * n_items >= CELLS_AT_ONCE:
                    yield values()
                    ids, counts, lengths = [], [], []
        if ids:
            yield values()

    return texts.mapInArrow(ranked, "item long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", settings: Settings = Settings()) -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the best documents of each item, scores above 0 only.

    Terms are runs of letters, digits and non-ASCII characters; only A to Z lose their
    case. Rare terms weigh more, and repeats and long documents count less (whole
    numbers throughout, so ranks don't depend on rounding). Equal scores rank by id, null
    ids last. Null texts have no terms; each document row counts by itself, also if rows
    repeat. Items without terms have no rows; item rows with equal ids are one item.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    item_type = wanted.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {item_type}, doc_id long, score long")
    for ids, groups in item_groups(wanted, settings):
        terms = Terms.of(groups)
        shared, n_terms = spark.sparkContext.broadcast(terms), len(terms.bounds) - 1
        n, length, holding = term_statistics(texts, shared, n_terms)
        if not n:
            break
        weights = np.floor(1000 * np.log((2 * n + 2) / (2 * holding + 1))).astype(np.int64)
        best = best_documents(texts, shared, weights, len(ids), n, length, settings.best)
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, item_id {item_type}")
        found = found.unionByName(best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= settings.best)
            .select("item_id", "rank", F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"))
