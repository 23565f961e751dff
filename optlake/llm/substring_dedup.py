"""Remove passages that an earlier document already holds.

A window is a fixed number of consecutive words of one document. Each word
covered by a window that also starts in a document with a smaller id is removed.

Most windows occur once, so a count-min sketch keeps them out of the shuffle. Equal
windows contain the same smallest shorter run of words; partitions count in how many
documents each such run occurs, as sparse rows of sketch cells, and the merged cells
can only overestimate. The cells seen in two or more documents become a bitmap of
bounded size. The second pass groups exactly the windows whose run is in the bitmap;
no repeated window is lost, whatever the bitmap's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from optlake.llm.tables import materialise
from optlake.llm.word_runs import hash_runs, hash_words, smallest_within


@dataclass(frozen=True)
class Settings:
    """``window`` words a window; ``run`` words of the runs that the sketch counts.

    The sketch has ``2 ** cell_bits`` cells. The bitmap has eight bits for each
    repeated cell, but never more than ``2 ** most_bitmap_bits``: beyond that it
    passes more windows to the exact step, and still all repeated ones.
    """

    window: int = 13
    run: int = 5
    cell_bits: int = 42
    least_bitmap_bits: int = 20
    most_bitmap_bits: int = 29


BLOCK_BITS = 16


def windows_of(words: np.ndarray, texts: np.ndarray, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Places where a whole window of one text starts, and the sketch cell of each."""
    inside = np.flatnonzero(texts[:len(texts) - settings.window + 1] == texts[settings.window - 1:]) if len(words) >= settings.window else []
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    runs = smallest_within(hash_runs(words, settings.run), settings.window - settings.run + 1)
    return inside, (runs[inside] >> np.uint64(64 - settings.cell_bits)).astype(np.int64)


def sketch_cells(documents: DataFrame, settings: Settings) -> DataFrame:
    """Cells of the merged sketch that two or more documents may share."""
    def partition_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, texts in hash_words(batch.column("text").to_pylist()):
                places, cells = windows_of(words, texts, settings)
                if not len(places):
                    continue
                owners = texts[places]
                new = np.concatenate([[True], (cells[1:] != cells[:-1]) | (owners[1:] != owners[:-1])])
                cells, owners = cells[new], owners[new]
                order = np.lexsort((owners, cells))
                cells, owners = cells[order], owners[order]
                new = np.concatenate([[True], (cells[1:] != cells[:-1]) | (owners[1:] != owners[:-1])])
                held, counts = np.unique(cells[new], return_counts=True)
                yield pa.RecordBatch.from_pydict({"cell": held, "n": counts.astype(np.int32)})

    return (documents.select("text").mapInArrow(partition_sketch, "cell long, n int")
            .groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1").select("cell"))


def bitmap_of(cells: DataFrame, settings: Settings) -> np.ndarray:
    """Bytes with a bit set for every cell, put together in blocks by separate tasks."""
    wanted = max(1, 8 * cells.count()).bit_length()
    bits = max(BLOCK_BITS, min(settings.most_bitmap_bits, max(settings.least_bitmap_bits, wanted)))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(1 << BLOCK_BITS, dtype=bool)
        held[rows.place.to_numpy() & ((1 << BLOCK_BITS) - 1)] = True
        return pd.DataFrame({"block": [rows.block.iloc[0]], "held": [np.packbits(held).tobytes()]})

    place = F.col("cell").bitwiseAND((1 << bits) - 1)
    blocks = (cells.select(place.alias("place")).distinct()
              .withColumn("block", F.shiftright("place", BLOCK_BITS))
              .groupBy("block").applyInPandas(block, "block long, held binary"))
    out = np.zeros((1 << (bits - BLOCK_BITS), (1 << BLOCK_BITS) // 8), dtype=np.uint8)
    for row in blocks.toLocalIterator():
        out[row.block] = np.frombuffer(row.held, dtype=np.uint8)
    return out.reshape(-1)


def runs_by_owner(owners: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct owners, and for each the first and last of every run of consecutive starts, in one flat array."""
    order = np.lexsort((starts, owners))
    owners, starts = owners[order], starts[order]
    breaks = np.flatnonzero((owners[1:] != owners[:-1]) | (starts[1:] > starts[:-1] + 1))
    first, last = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(starts) - 1]])
    ends = np.stack([starts[first], starts[last]], axis=1)
    held, at = np.unique(owners[first], return_index=True)
    return held, [part.reshape(-1) for part in np.split(ends, at[1:])]


def candidate_windows(documents: DataFrame, bitmap: np.ndarray, settings: Settings) -> DataFrame:
    """Windows whose cell is in the bitmap, already compared within each batch of documents.

    A window that a smaller document of the batch also holds is settled: such windows
    leave as runs (first and last start) in one row for each document. The others
    leave as rows of their own, keyed by a 96-bit hash (one, two), so a window that
    very many documents hold sends one document's rows a batch.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bitmap)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, mask = shared.value, len(shared.value) * 8 - 1
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(zero_copy_only=False), []
            for first, words, texts in hash_words(batch.column("text").to_pylist()):
                places, cells = windows_of(words, texts, settings)
                spots = cells & mask
                places = places[(held[spots >> 3] >> (7 - (spots & 7)).astype(np.uint8)) & 1 == 1]
                if len(places):
                    found.append((hash_runs(words, settings.window)[places].view(np.int64),
                                  (hash_runs(words, settings.window, seed=7)[places] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                                  ids[first + texts[places]], (places - np.searchsorted(texts, texts[places])).astype(np.int32)))
            if not found:
                continue
            one, two, owners, starts = map(np.concatenate, zip(*found))
            order = np.lexsort((owners, two, one))
            one, two, owners, starts = one[order], two[order], owners[order], starts[order]
            first = np.flatnonzero(np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])]))
            settled = owners > np.repeat(owners[first], np.diff(first, append=len(owners)))
            if settled.any():
                held_by, runs = runs_by_owner(owners[settled], starts[settled])
                none = pa.nulls(len(runs), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(held_by), none, pa.array(held_by), none, pa.array(runs, pa.list_(pa.int32()))], schema=schema)
            new = ~settled
            yield pa.RecordBatch.from_arrays([pa.array(one[new]), pa.array(two[new]), pa.array(owners[new]), pa.array(starts[new]),
                                              pa.nulls(int(new.sum()), pa.list_(pa.int32()))], schema=schema)

    schema = pa.schema([("one", pa.int64()), ("two", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int32()), ("runs", pa.list_(pa.int32()))])
    return documents.select("doc_id", "text").mapInArrow(windows, "one long, two int, doc_id long, start int, runs array<int>")


def repeated_starts(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Where windows start that also start in a document with a smaller id, one row per such document.

    ``starts`` lists single starts, ``runs`` first and last starts of further runs.
    """
    bitmap = bitmap_of(materialise(sketch_cells(documents, settings), "repeated-cells"), settings)
    alike = Window.partitionBy("one", "two")
    return (candidate_windows(documents, bitmap, settings)
            .withColumn("first", F.min("doc_id").over(alike)).where("runs IS NOT NULL OR doc_id > first")
            .groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.flatten(F.collect_list("runs")).alias("runs")))


def remove_repeated(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    settings: Settings = Settings()) -> DataFrame:
    """Every row of ``documents`` with n_words, n_removed and kept_text (kept words joined by one space).

    The added columns replace input columns of the same name. Ids must be whole
    numbers and name one text; rows repeated with their id are treated alike, and
    rows with a null id keep all their words. A null text has no words.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    starts = repeated_starts(texts.where("doc_id IS NOT NULL"), settings)

    @pandas_udf("n_words long, n_removed long, kept_text string")
    def kept(texts: pd.Series, starts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, own, further in zip(texts, starts, runs):
            words = (text or "").encode().split()
            total = len(words)
            if own is not None:
                steps = np.zeros(total + settings.window + 1, dtype=np.int64)
                np.add.at(steps, np.minimum(np.concatenate([own, further[::2]]).astype(np.int64), total), 1)
                np.add.at(steps, np.minimum(np.concatenate([own, further[1::2]]).astype(np.int64) + settings.window, total), -1)
                covered = np.cumsum(steps)[:total] > 0
                words = [word for word, gone in zip(words, covered.tolist()) if not gone]
            out.append((total, total - len(words), b" ".join(words).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    added = ["n_words", "n_removed", "kept_text"]
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"))
    return (rows.join(starts, "doc_id", "left").select("row", kept(F.col(f"row.`{text_col}`"), "starts", "runs").alias("kept"))
            .select(*(F.col(f"row.`{name}`") for name in documents.columns if name not in added), "kept.*"))
