"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles.

A document's shingles (runs of five words) weigh more the more often they occur.
Each shingle's copies arrive at exponentially distributed times, faster for greater
weights, and each arrival lands in a random lane of the signature; a lane keeps its
earliest shingle. A shingle stops as soon as its next arrival is later than every
lane's, so most stop after a few. Two signatures agree in a lane with the
probability Jaccard similarity of the documents.

Bands of lanes gather candidates. Documents with equal words form one class and
count once. Members of a band bucket are verified against its most central one, the
one that shares most with others, such as the text that the others were copied from.
Where a bucket still holds several components, the documents outside its largest
component are compared with all others inside the tasks, in blocks: first by signature,
then by the texts of those that have a likely partner. Tasks return only links that join
components. So a group of near copies costs about one comparison a
member, and no pair that shares a bucket goes unexamined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from optlake.llm.components import connected_components
from optlake.llm.tables import materialise, whole_groups
from optlake.llm.word_runs import GOLDEN, hash_runs, hash_words, mixed


@dataclass(frozen=True)
class Settings:
    """``bands`` times ``rows`` lanes; documents at least ``similarity`` alike are linked."""

    shingle: int = 5
    bands: int = 24
    rows: int = 5
    similarity: float = 0.8
    block: int = 512

    @property
    def lanes(self) -> int:
        return self.bands * self.rows


def shingles(words: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a block: text, hash and weight (1 + ln of the count).

    A text of fewer words has one shingle, all its words; a text without words has none.
    """
    runs = hash_runs(words, length)
    inside = np.flatnonzero(texts[:len(runs)] == texts[length - 1:]) if len(runs) else np.empty(0, np.int64)
    owners, hashes = texts[inside], runs[inside]
    present, first, counts = np.unique(texts, return_index=True, return_counts=True)
    short = counts < length
    whole = [hash_runs(words[at:at + n], n)[0] for at, n in zip(first[short], counts[short])]
    owners, hashes = np.concatenate([owners, present[short]]), np.concatenate([hashes, np.array(whole, dtype=np.uint64)])
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])])) if len(order) else order
    return owners[new], hashes[new], 1 + np.log(np.diff(new, append=len(owners)))


def signatures(owners: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n: int, lanes: int) -> np.ndarray:
    """ProbMinHash signatures of n texts, one row each; a text without shingles has zeros."""
    earliest = np.full(n * lanes, np.inf)
    chosen = np.zeros(n * lanes, dtype=np.uint64)
    times, state = np.zeros(len(hashes)), hashes
    while len(hashes):
        state = mixed(state + GOLDEN)
        times = times - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53) / weights
        spots = owners * lanes + (mixed(state ^ GOLDEN) % np.uint64(lanes)).astype(np.int64)
        np.minimum.at(earliest, spots, times)
        won = times == earliest[spots]
        chosen[spots[won]] = hashes[won]
        active = np.unique(owners)
        latest = np.full(n, -1.0)
        latest[active] = earliest.reshape(n, lanes)[active].max(axis=1)
        going = times < latest[owners]
        owners, hashes, weights, times, state = owners[going], hashes[going], weights[going], times[going], state[going]
    return chosen.reshape(n, lanes)


def band_keys(signature: np.ndarray, settings: Settings) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    split = signature.reshape(-1, settings.bands, settings.rows)
    keys = np.broadcast_to(np.arange(settings.bands, dtype=np.uint64), split.shape[:2]).copy()
    for row in range(settings.rows):
        keys = mixed(keys * GOLDEN + split[:, :, row])
    return keys.view(np.int64)


def with_bands(documents: DataFrame, settings: Settings) -> DataFrame:
    """Rows (doc_id, same, bands, lanes): ``same`` is equal for equal word sequences; ``lanes`` has a byte a lane."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, texts in hash_words(batch.column("text").to_pylist()):
                n = int(texts[-1]) + 1 if len(texts) else 0
                if not n:
                    continue
                signed_texts = signatures(*shingles(words, texts, settings.shingle), n, settings.lanes)
                keys, lanes = band_keys(signed_texts, settings), (signed_texts & np.uint64(255)).astype(np.uint8)
                held, starts = np.unique(texts, return_index=True)
                places = (np.arange(len(texts)) - np.repeat(starts, np.diff(starts, append=len(texts)))).astype(np.uint64)
                sums = [np.add.reduceat(mixed(words * GOLDEN + mixed(places + np.uint64(seed))), starts) for seed in (1, 1 << 40)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(first + held)),
                    "same": pa.array([a + b for a, b in zip(*(map(lambda x: x.tobytes(), own) for own in sums))], pa.binary()),
                    "bands": pa.array(list(keys[held]), pa.list_(pa.int64())),
                    "lanes": pa.array([lanes[i].tobytes() for i in held], pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(signed, "doc_id long, same binary, bands array<long>, lanes binary")


def probability_jaccard(one: np.ndarray, one_weights: np.ndarray, other: np.ndarray, other_weights: np.ndarray) -> float:
    """Exact probability Jaccard similarity of two weighted sets (sorted hashes)."""
    common, left, right = np.intersect1d(one, other, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    v, w = one_weights[left], other_weights[right]
    order = np.argsort(v / w)
    v, w = v[order], w[order]
    # For shingle i: sum over j of max(v_j / v_i, w_j / w_i); those with a greater ratio v / w count by v.
    above = np.concatenate([np.cumsum(v[::-1])[::-1][1:], [0.0]]) + one_weights.sum() - v.sum()
    below = np.cumsum(w) + other_weights.sum() - w.sum()
    return float((1 / (above / v + below / w)).sum())


def weighted_shingles(texts: list[str], settings: Settings) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes and weights of each text's shingles."""
    out = []
    for _, words, owners in hash_words(texts):
        held, hashes, weights = shingles(words, owners, settings.shingle)
        bounds = np.searchsorted(held, np.arange(1, int(owners[-1]) + 1)) if len(owners) else []
        out += zip(np.split(hashes, bounds), np.split(weights, bounds))
    return out


def verified(pairs: DataFrame, texts: DataFrame, settings: Settings) -> DataFrame:
    """Pairs (a, b) of classes whose texts are similar enough."""
    @pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(pd.concat([left, right]))
        known = weighted_shingles(list(distinct), settings)
        return pd.Series([probability_jaccard(*known[a], *known[b]) for a, b in zip(codes[:len(left)], codes[len(left):])], dtype="float64")

    a, b = (texts.select(F.col("class_id").alias(name), F.col("text").alias(f"text_{name}")) for name in "ab")
    return pairs.join(a, "a").join(b, "b").where(similarity("text_a", "text_b") >= settings.similarity).select("a", "b")


PAIR_OF_BLOCKS = ["bucket", "x_block", "y_block"]


def likely_pairs(rows: pd.DataFrame, bounds: np.ndarray, settings: Settings) -> Iterator[list[tuple[float, int, int]]]:
    """For each pair of blocks, the pairs (agreement, x, y) of a row with role x and one with role y that may be similar.

    Pairs whose signatures agree in far fewer lanes than the limit asks for (four
    standard deviations) are left out, as are pairs already joined. A pair that shares
    several buckets counts in that of its first common band only.
    """
    least = settings.similarity - 4 * np.sqrt(settings.similarity * (1 - settings.similarity) / settings.lanes)
    ids, components, buckets, is_x = (rows[name].to_numpy() for name in ("class_id", "component", "bucket", "is_x"))
    main = components == rows.main.to_numpy()
    lanes = np.frombuffer(b"".join(rows.lanes), np.uint8).reshape(len(rows), settings.lanes)
    bands = np.concatenate(rows.bands.tolist()).reshape(len(rows), settings.bands)
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        right, pairs = first + np.flatnonzero(~is_x[first:end]), []
        for x in (first + np.flatnonzero(is_x[first:end])).tolist():
            open_ = right[(components[right] != components[x]) & (main[right] | (ids[x] < ids[right]))]
            agree = (lanes[open_] == lanes[x]).mean(axis=1)
            open_, agree = open_[agree >= least], agree[agree >= least]
            here = bands[x][(bands[open_] == bands[x]).argmax(axis=1)] == buckets[x]
            pairs += [(share, x, y) for share, y in zip(agree[here].tolist(), open_[here].tolist())]
        yield pairs


def with_likely_partner(settings: Settings):
    """Keep the rows of each pair of blocks that are in any likely pair."""
    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, bounds in whole_groups(batches, PAIR_OF_BLOCKS):
            yield rows.iloc[sorted({i for pairs in likely_pairs(rows, bounds, settings) for _, *pair in pairs for i in pair})]

    return kept


def compare_components(settings: Settings):
    """Compare rows with role x with those of role y by their texts, and return links that join components."""
    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root = {}

        def find(component: int) -> int:
            while component in root:
                component = root[component]
            return component

        for rows, bounds in whole_groups(batches, PAIR_OF_BLOCKS):
            ids, components, texts, links = rows.class_id.to_numpy(), rows.component.tolist(), rows.text.tolist(), []
            for pairs in likely_pairs(rows, bounds, settings):
                used = sorted({i for _, *pair in pairs for i in pair})
                known = dict(zip(used, weighted_shingles([texts[i] for i in used], settings)))
                for _, x, y in sorted(pairs, reverse=True):
                    one, other = find(components[x]), find(components[y])
                    if one != other and probability_jaccard(*known[x], *known[y]) >= settings.similarity:
                        root[one] = other
                        links.append((ids[x], ids[y]))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compared


def links_between_components(members: DataFrame, components: DataFrame, classes: DataFrame, texts: DataFrame,
                             settings: Settings) -> DataFrame:
    """Further links (a, b) in buckets whose members are not yet in one component."""
    placed = materialise(members.select("bucket", "class_id").join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
                         .withColumn("component", F.coalesce("component", "class_id")), "placed")
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    block = settings.block
    mixed_buckets = (sizes.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("all"),
                                                 F.max("n").alias("largest"))
                     .where("largest < all")
                     .select("bucket", "main", F.ceil((F.col("all") - F.col("largest")) / block).alias("x_blocks"),
                             F.ceil(F.col("all") / block).alias("y_blocks")))
    rows = placed.join(mixed_buckets, "bucket")
    own = lambda blocks: F.pmod(F.xxhash64("class_id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    kept = ["bucket", "class_id", "component", "main"]
    x = rows.where("component <> main").select(*kept, F.lit(True).alias("is_x"), own("x_blocks").alias("x_block"), every("y_blocks").alias("y_block"))
    y = rows.select(*kept, F.lit(False).alias("is_x"), own("y_blocks").alias("y_block"), every("x_blocks").alias("x_block"))
    signed = x.unionByName(y).join(classes.select("class_id", "lanes", "bands"), "class_id")
    by_blocks = lambda rows: rows.repartition(*PAIR_OF_BLOCKS).sortWithinPartitions(*PAIR_OF_BLOCKS)
    likely = materialise(by_blocks(signed).mapInPandas(with_likely_partner(settings), signed.schema), "likely-partners")
    return by_blocks(likely.join(texts, "class_id")).mapInPandas(compare_components(settings), "a long, b long")


def group_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          settings: Settings = Settings()) -> DataFrame:
    """Rows (doc_id, class_id, group_id), one per distinct id.

    class_id is the smallest id with the same words, group_id the smallest id
    reachable by links between similar classes. Documents without words, and
    null texts, are alone. Rows with a null id are left out.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    signed = materialise(with_bands(texts, settings), "signatures")
    classes = materialise(signed.groupBy("same").agg(F.min("doc_id").alias("class_id"), F.min_by(F.struct("bands", "lanes"), "doc_id").alias("own"))
                          .select("same", "class_id", "own.*"), "classes")
    buckets = classes.select("class_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = materialise(buckets.join(shared, "bucket"), "shared-buckets")
    reach = members.groupBy("class_id").agg(F.sum("n").alias("reach"))
    centres = (members.join(reach, "class_id").groupBy("bucket").agg(F.min_by("class_id", F.struct(-F.col("reach"), "class_id")).alias("a")))
    candidate_texts = materialise(
        texts.join(reach.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
        .groupBy(F.col("doc_id").alias("class_id")).agg(F.min("text").alias("text")), "candidate-texts")
    stars = members.join(centres, "bucket").where("a <> class_id").select("a", F.col("class_id").alias("b")).distinct()
    links = materialise(verified(stars, candidate_texts, settings), "links")
    further = materialise(links_between_components(members, connected_components(links), classes, candidate_texts, settings), "links")
    groups = connected_components(links.unionByName(further))
    of_class = classes.select("same", "class_id")
    return (texts.select("doc_id").distinct()
            .join(signed.select("doc_id", "same").dropDuplicates(["doc_id"]).join(of_class, "same").drop("same"), "doc_id", "left")
            .withColumn("class_id", F.coalesce("class_id", "doc_id"))
            .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", "class_id", F.coalesce("component", "class_id").alias("group_id")))


def keep_one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     settings: Settings = Settings()) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id; columns unchanged.

    Rows are judged by their own texts, also if ids repeat or are null; a null id counts as
    the greatest. Of texts without words, only rows with equal id and text are copies.
    """
    row = "_row"
    while row in documents.columns:
        row += "_"
    keyed = materialise(documents.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = group_near_duplicates(keyed, row, text_col, settings).select(F.col("doc_id").alias(row), F.col("group_id").alias("_group"))
    text, blank = F.col(text_col), ~F.coalesce(F.col(text_col).rlike(r"\S"), F.lit(False))
    rows = keyed.select(row, F.col(id_col).alias("_id"), F.when(blank, F.struct(F.col(id_col).alias("id"), text.alias("text"))).alias("_blank"))
    kept = (rows.join(groups, row).groupBy(F.when(F.col("_blank").isNull(), F.col("_group")).alias("_group"), "_blank")
            .agg(F.min(F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col(row).alias("row"))).alias("first"))
            .select(F.col("first.row").alias(row)))
    return keyed.join(kept, row, "left_semi").select(*documents.columns)
