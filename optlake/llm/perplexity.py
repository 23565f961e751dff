"""Reject documents whose text is too surprising, or too predictable, for their language.

Spark counts the runs of a few bytes (n-grams) in the texts of each language. From these
counts follow the modified Kneser-Ney probabilities of the last byte of every run:
shorter runs count by how many different bytes precede them, and each order passes what
it discounts on to the next shorter one. The probabilities are kept as arrays sorted by
a hash of language and run, in shards of bounded size; each is sent to the tasks in
turn, which look up all runs of their texts in it. What the shards add up to is a
text's perplexity, and bands around the median of its language decide.

Before that, plain rules reject very short and very repetitive documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optlake.llm.tables import materialise
from optlake.llm.word_runs import hash_runs, hash_words, mixed

BLANKS, SYMBOLS = b" \t\n\x0b\f\r", b"#*$%&|<>"
BYTES_AT_ONCE = 1 << 20
LOOKUPS_AT_ONCE = 1 << 14
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Settings:
    """Runs of ``order`` bytes (6 at most), in shards of about ``shard_runs``.

    A text passes if the logarithm of its perplexity is within ``width`` median
    absolute deviations of its language's median; a deviation counts as
    ``least_deviation`` of the median at least, so that a language of copies doesn't
    reject all else.
    """

    order: int = 6
    shard_runs: int = 1 << 23
    width: float = 8.0
    least_deviation: float = 0.01
    least_words: int = 50
    most_repeated: float = 0.5


def texts_of(batch: pa.RecordBatch) -> Iterator[str | None]:
    """The texts of a batch one by one, so that they are never all copied at once."""
    return (text.as_py() for text in batch.column("text"))


def byte_runs(texts: Iterable[str | None], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: the run that ends at each byte, as a whole number, and the text of each.

    Texts start with zero bytes, so their first bytes end runs too. Long texts go on in the next block.
    """
    before = order - 1
    block, owners, size = [], [], 0

    def runs():
        letters = np.frombuffer(b"".join(block), dtype=np.uint8).astype(np.uint64)
        sizes = np.array([len(piece) for piece in block])
        out = np.zeros(len(letters) - before, dtype=np.uint64)
        for place in range(order):
            out = (out << np.uint64(8)) | letters[place:place + len(out)]
        inside = np.ones(len(letters), dtype=bool)
        inside[(np.cumsum(sizes)[:, None] - np.arange(1, before + 1)).ravel()] = False
        return out[inside[:len(out)]], np.repeat(np.array(owners), sizes - before)

    for number, text in enumerate(texts):
        raw = b"\0" * before + (text or "").encode()
        for at in range(0, len(raw) - before, BYTES_AT_ONCE):
            piece = raw[at:at + BYTES_AT_ONCE + before]
            if block and (size + len(piece) > BYTES_AT_ONCE or len(block) == 1 << 16):
                yield runs()
                block, owners, size = [], [], 0
            block.append(piece)
            owners.append(number)
            size += len(piece)
    if block:
        yield runs()


def by_language(batch: pa.RecordBatch, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of a batch with the place of their language above their bytes, their texts, and the languages."""
    languages = batch.column("language").to_numpy()
    for runs, owners in byte_runs(texts_of(batch), order):
        held, place = np.unique(languages[owners[0]:owners[-1] + 1], return_inverse=True)
        yield runs | place.astype(np.uint64)[owners - owners[0]] << np.uint64(48), owners, held


def count_runs(texts: DataFrame, order: int) -> DataFrame:
    """Rows (language, run, n) over all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs, _, languages in by_language(batch, order):
                held, n = np.unique(runs, return_counts=True)
                yield pa.RecordBatch.from_pydict({"language": languages[(held >> np.uint64(48)).astype(np.int64)],
                                                  "run": (held & np.uint64((1 << 48) - 1)).astype(np.int64), "n": n.astype(np.int64)})

    return texts.mapInArrow(counted, "language long, run long, n long").groupBy("language", "run").agg(F.sum("n").alias("n"))


def tail(run: Column, size: Column | int) -> Column:
    """The last ``size`` bytes of a run."""
    return run.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(8).cast("int") * size) - 1)


def all_sizes(counts: DataFrame, order: int) -> DataFrame:
    """Rows (size, language, run, n): below full size, n is how many different bytes precede the run."""
    sizes = F.explode(F.sequence(F.lit(1), F.lit(order - 1)))
    longer = counts.select("language", "run", sizes.alias("size")).select("size", "language", tail(F.col("run"), F.col("size") + 1).alias("run")).distinct()
    shorter = longer.groupBy("size", "language", tail(F.col("run"), F.col("size")).alias("run")).agg(F.count(F.lit(1)).alias("n"))
    return shorter.unionByName(counts.withColumn("size", F.lit(order)))


def discounts(runs: DataFrame) -> DataFrame:
    """Rows (size, language, d1, d2, d3): what runs seen once, twice and more often lose, from how many there are of each."""
    seen = runs.groupBy("size", "language").agg(*(F.count_if(F.col("n") == n).cast("double").alias(f"n{n}") for n in (1, 2, 3, 4)))
    share = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))

    def lost(n: int) -> Column:
        """Half of the count where too few runs are seen that often."""
        exact = n - (n + 1) * share * F.try_divide(F.col(f"n{n + 1}"), F.col(f"n{n}"))
        return F.when((exact > 0) & (exact < n), exact).otherwise(n / 2).alias(f"d{n}")

    return seen.select("size", "language", lost(1), lost(2), lost(3))


def probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Rows (language, run, p): the interpolated probability of each run's last byte after the bytes before it."""
    runs = materialise(all_sizes(counts, order), "runs-of-all-sizes")
    # At most 256 runs go on from the same bytes, however many a language has.
    same = ["size", "language", "before"]
    alike = Window.partitionBy(*same)
    lost = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    discounted = runs.join(discounts(runs), ["size", "language"]).withColumn("lost", lost).withColumn("before", F.shiftright("run", 8))
    terms = materialise(discounted.repartition(*same).select(
        "size", "language", "run", ((F.col("n") - F.col("lost")) / F.sum("n").over(alike)).alias("kept"),
        (F.sum("lost").over(alike) / F.sum("n").over(alike)).alias("passed_on")), "discounted-runs")
    found = terms.where("size = 1").select("language", "run", (F.col("kept") + F.col("passed_on") / 256).alias("p"))
    for size in range(2, order + 1):
        shorter = found.select("language", F.col("run").alias("tail"), "p")
        found = (terms.where(F.col("size") == size).withColumn("tail", tail(F.col("run"), size - 1)).join(shorter, ["language", "tail"])
                 .select("language", "run", (F.col("kept") + F.col("passed_on") * F.col("p")).alias("p")))
    return found


def hashed(languages: np.ndarray, runs: np.ndarray) -> np.ndarray:
    return mixed(mixed(languages.view(np.uint64)) + runs.view(np.uint64))


def shards(model: DataFrame, settings: Settings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hashes of all runs, sorted, and the logarithms of their probabilities, one bounded part at a time."""
    n = -(-model.count() // settings.shard_runs)
    for number in range(n):
        own = model.where(F.pmod(F.xxhash64("language", "run"), F.lit(n)) == number) if n > 1 else model
        table = own.select("language", "run", F.log("p").cast("float").alias("log_p")).toArrow()
        hashes = hashed(table["language"].to_numpy(), table["run"].to_numpy())
        order = np.argsort(hashes)
        yield hashes[order], table["log_p"].to_numpy()[order]


class Places:
    """Finds numbers among sorted 64-bit hashes.

    The numbers' range is cut into equal parts that hold a few hashes each, so that a search
    takes few steps however many hashes there are.
    """

    def __init__(self, hashes: np.ndarray):
        bits = max(len(hashes).bit_length() - 2, 1)
        self.hashes, self.shift = hashes, np.uint64(64 - bits)
        self.bounds = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)
        self.steps = int(np.diff(self.bounds, append=len(hashes)).max()).bit_length()

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each number that is there; other numbers get the place of some other hash."""
        last = len(self.hashes) - 1
        at = np.minimum(self.bounds[wanted >> self.shift], last)
        for step in reversed(range(self.steps)):
            ahead = np.minimum(at + (1 << step), last)
            at = np.where(self.hashes[ahead] <= wanted, ahead, at)
        return at


def log_likelihoods(texts: DataFrame, shard: tuple[np.ndarray, np.ndarray], order: int) -> DataFrame:
    """Rows (key, log_p): for each text, what the runs in the shard add to its log-likelihood."""
    shared = texts.sparkSession.sparkContext.broadcast((Places(shard[0]), shard[1]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, log_p = shared.value
        for batch in batches:
            total, languages = np.zeros(batch.num_rows), mixed(batch.column("language").to_numpy().view(np.uint64))
            for runs, owners in byte_runs(texts_of(batch), order):
                found = np.empty(len(runs))
                for first in range(0, len(runs), LOOKUPS_AT_ONCE):
                    part = slice(first, first + LOOKUPS_AT_ONCE)
                    wanted = mixed(languages[owners[part]] + runs[part])
                    at = places.of(wanted)
                    found[part] = np.where(places.hashes[at] == wanted, log_p[at], 0)
                total += np.bincount(owners, found, len(total))
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "log_p": total})

    return texts.mapInArrow(summed, "key binary, log_p double")


def measure(texts: DataFrame) -> DataFrame:
    """Rows (key, language, n_bytes and the measures of the plain rules)."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            n_words, repeated = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
            for first, words, owners in hash_words(texts_of(batch)):
                n_words += np.bincount(first + owners, minlength=size)
                repeated += np.bincount(first + owners[in_repeated_windows(words, owners)], minlength=size)
            rows = [(len(raw), *plain_measures(text or "", raw)) for text in texts_of(batch) for raw in [(text or "").encode()]]
            n_bytes, word_chars, n_symbols, n_dup_lines = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "language": batch.column("language"), "n_bytes": n_bytes, "n_words": n_words,
                                              "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines, "n_repeat_words": repeated})

    return texts.mapInArrow(measured, "key binary, language long, n_bytes long, " + ", ".join(f"{name} long" for name in MEASURES))


def plain_measures(text: str, raw: bytes) -> tuple[int, int, int]:
    """Characters in words, symbols, and lines that repeat an earlier one."""
    lines = [line for line in raw.split(b"\n") if line.strip(BLANKS)]
    return (len(text) - len(raw) + len(raw.translate(None, BLANKS)), len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)))


def in_repeated_windows(words: np.ndarray, owners: np.ndarray, width: int = 3) -> np.ndarray:
    """Whether each word lies in a window of words that its text holds twice or more."""
    out = np.zeros(len(words), dtype=bool)
    places = np.flatnonzero(owners[:-width + 1] == owners[width - 1:]) if len(words) >= width else np.empty(0, dtype=np.int64)
    windows = mixed(hash_runs(words, width)[places] + owners[places].astype(np.uint64))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = places[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(places) else places
    for offset in range(width):
        out[repeated + offset] = True
    return out


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
          settings: Settings = Settings()) -> DataFrame:
    """One row per document: doc_id, the measures, base_failed, perplexity (of a byte) and kept.

    Measures: n_words, word_chars (code points in words), n_symbols, n_dup_lines,
    n_repeat_words (words in windows of three that the text holds twice or more).
    base_failed marks documents with too few words or too many repeated ones. Null texts
    are empty, have no perplexity and fail. Documents without a language are judged
    among themselves. Equal texts of one language get equal verdicts, and count once
    for its median. Repeated rows and null ids stay.
    """
    language = F.xxhash64(F.col(language_col).cast("string"))
    key = F.unhex(F.sha2(F.concat(language.cast("string"), F.lit(" "), F.coalesce(F.col(text_col), F.lit(""))), 256))
    texts = documents.select(key.alias("key"), language.alias("language"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    model = materialise(probabilities(materialise(count_runs(texts.select("language", "text"), settings.order), "runs"), settings.order), "run-probabilities")
    parts = [log_likelihoods(texts, shard, settings.order).groupBy("key").agg(F.first("log_p").alias("log_p")) for shard in shards(model, settings)]
    measured = measure(texts).groupBy("key").agg(*(F.first(name).alias(name) for name in ["language", "n_bytes", *MEASURES]))
    if parts:
        measured = measured.join(reduce(DataFrame.unionByName, parts).groupBy("key").agg(F.sum("log_p").alias("log_p")), "key", "left")
    else:
        measured = measured.withColumn("log_p", F.lit(None).cast("double"))
    failed = (F.col("n_words") < settings.least_words) | (F.col("n_repeat_words") > settings.most_repeated * F.col("n_words"))
    measured = materialise(measured.select("key", "language", *MEASURES, failed.alias("base_failed"),
                                           F.try_divide(-F.col("log_p"), F.col("n_bytes")).alias("surprise")), "measured-texts")
    judged = measured.join(bands(measured.where("NOT base_failed"), settings), "language", "left") \
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("surprise").between(F.col("lower"), F.col("upper")), F.lit(False)))
    return (documents.select(F.col(id_col).alias("doc_id"), key.alias("key"))
            .join(judged.select("key", *MEASURES, "base_failed", F.exp("surprise").alias("perplexity"), "kept"), "key").drop("key"))


def bands(measured: DataFrame, settings: Settings) -> DataFrame:
    """Rows (language, lower, upper): the band of log-perplexities that pass."""
    # Counts of rounded values stand for the texts, so a common language stays small.
    counted = measured.groupBy("language", F.round("surprise", 4).alias("surprise")).agg(F.count(F.lit(1)).alias("n"))
    middle = counted.groupBy("language").agg(F.percentile("surprise", 0.5, F.col("n")).alias("median"))
    apart = F.abs(F.col("surprise") - F.col("median"))
    spread = counted.join(middle, "language").groupBy("language", "median").agg(F.percentile(apart, 0.5, F.col("n")).alias("deviation"))
    half = settings.width * F.greatest("deviation", settings.least_deviation * F.col("median"))
    return spread.select("language", (F.col("median") - half).alias("lower"), (F.col("median") + half).alias("upper"))
