"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

Equal vectors of a label form one class and are hashed once. In each of several
tables, the signs of a vector's products with random directions are its bucket.
Labels with more vectors take more directions, so that buckets stay small, and more
tables, so that no more pairs are missed.
Vectors that share a bucket are compared exactly, in double precision; a pair counts
in the first table in which it meets. A large bucket is split into blocks, and each
pair of blocks is a task group of its own, so no task holds a whole hot bucket. Tasks
return link counts and a spanning forest of the links, not the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.llm.components import connected_components
from optlake.llm.tables import materialise, whole_groups


@dataclass(frozen=True)
class Settings:
    """A pair at the limit ``cosine`` shares no bucket with a probability of ``missed`` at most."""

    cosine: float = 0.98
    missed: float = 3.5e-5
    least_bits: int = 16
    block: int = 1024

    def hashes(self, vectors: int) -> tuple[int, int]:
        """Tables, and bits of a bucket in each, for that many vectors of one label."""
        bits = min(max(self.least_bits, vectors.bit_length()), 62)
        shared = (1 - math.acos(self.cosine) / math.pi) ** bits
        return math.ceil(math.log(self.missed) / math.log1p(-shared)), bits


@lru_cache(maxsize=4)
def hyperplanes(dimensions: int, n: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, n)).astype(np.float32)


def hash_vectors(classes: DataFrame, tables: int, bits: int) -> DataFrame:
    """Add ``buckets``: one bucket number for each table."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            flat, starts = vectors.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *sizes])
            out = np.zeros((len(sizes), tables), dtype=np.int64)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                own = flat[starts[rows][:, None] + np.arange(size)].astype(np.float64)
                own /= np.abs(own).max(axis=1, keepdims=True)
                signs = (own.astype(np.float32) @ hyperplanes(int(size), tables * bits)) > 0
                powers = 1 << np.arange(bits)
                out[rows] = (signs.reshape(len(rows), tables, bits) * powers).sum(axis=2)
            buckets = pa.array(list(out), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, buckets], [*batch.schema.names, "buckets"])

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in classes.schema)
    return classes.mapInArrow(hashed, f"{fields}, buckets array<long>")


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n vertices, the smallest vertex reachable by the edges a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def compare_blocks(keys: list[str], settings: Settings):
    """Compare the vectors of each pair of blocks, which are groups of equal ``keys``."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in whole_groups(batches, keys):
            vectors = rows.vector.to_numpy()
            sizes = rows["size"].to_numpy()
            side, table, ids, copies = (rows[name].to_numpy() for name in ("own_block", "table", "class_id", "copies"))
            firsts, seconds, buckets = rows.first_block.to_numpy(), rows.second_block.to_numpy(), np.stack(rows.buckets.to_numpy())
            unit = np.zeros((len(rows), sizes.max()))
            for size in np.unique(sizes):
                own = np.stack(vectors[sizes == size]).astype(np.float64)
                own /= np.abs(own).max(axis=1, keepdims=True)
                unit[sizes == size, :size] = own / np.sqrt((own ** 2).sum(axis=1, keepdims=True))
            found = []
            for start, end in zip(bounds[:-1], bounds[1:]):
                if firsts[start] == seconds[start]:
                    left = right = np.arange(start, end)
                else:
                    left, right = (start + np.flatnonzero(side[start:end] == block) for block in (firsts[start], seconds[start]))
                x, y = np.nonzero(unit[left] @ unit[right].T >= settings.cosine)
                x, y = left[x], right[y]
                if firsts[start] == seconds[start]:
                    x, y = x[x < y], y[x < y]
                for earlier in range(table[start]):
                    if not len(x):
                        break
                    new = buckets[x, earlier] != buckets[y, earlier]
                    x, y = x[new], y[new]
                if len(x):
                    x, y, own = x - start, y - start, slice(start, end)
                    links = np.bincount(x, copies[own][y], end - start) + np.bincount(y, copies[own][x], end - start)
                    linked = np.flatnonzero(links)
                    found.append((ids[own][linked], links[linked].astype(np.int64), ids[own][forest(x, y, end - start)[linked]]))
            if found:
                yield pd.DataFrame(dict(zip(("class_id", "links", "root"), map(np.concatenate, zip(*found)))))

    return compared


def link_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                      settings: Settings = Settings()) -> DataFrame:
    """One row per input row: id, n_links, component_id, kept.

    Only vectors of one label and one length are compared. n_links counts the
    other rows within the cosine limit, component_id is the smallest id reachable
    by links, and kept marks the row that carries it. Rows without a label, and
    vectors that are null, empty, zero or hold null or non-finite numbers, link
    with nothing. A repeated row is a vector of its own under the same id.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.where(F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    largest = rows.where(F.col("label").isNotNull()).groupBy("label").count().agg(F.max("count")).first()[0] or 0
    classes = materialise(hash_vectors(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")),
        *settings.hashes(largest)), "vectors")
    bucket = ["label", "size", "table", "bucket"]
    placed = classes.select("class_id", "label", F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    blocks = placed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1").select(
        *bucket, F.ceil(F.col("n") / settings.block).cast("int").alias("blocks"))
    members = (placed.join(blocks, bucket)
               .withColumn("own_block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("first_block", F.least("own_block", "other")).withColumn("second_block", F.greatest("own_block", "other"))
               .drop("other", "blocks"))
    pair = [*bucket, "first_block", "second_block"]
    found = materialise(members.join(classes.select("class_id", "vector", "copies", "buckets"), "class_id")
                        .repartition(*pair).sortWithinPartitions(*pair)
                        .mapInPandas(compare_blocks(pair, settings), "class_id long, links long, root long"), "links")
    components = connected_components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    summary = (classes.select("label", "vector", "class_id", "copies").join(links, "class_id", "left")
               .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
               .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                       F.coalesce("component", "class_id").alias("component")))
    return (rows.join(summary, ["label", "vector"], "left")
            .select(F.col("vec_id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
