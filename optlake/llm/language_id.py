"""Language identification with sparse multinomial logistic regression.

Texts become TF-IDF weighted character n-grams (one to three characters, lower
case, hashed to a fixed number of buckets). Document frequencies are counted
over every text offered for learning. The weights are fitted by
follow-the-regularised-leader with elastic-net penalties on a bounded sample of
labelled texts, and a temperature fitted on texts left out of the updates
calibrates the probabilities. Prediction sums bucket weights over whole texts in
Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from optlake.llm.tables import few_at_a_time

BUCKETS = 1 << 16
CHARS_AT_ONCE = 1 << 16
UNDETERMINED = "und"


@dataclass(frozen=True)
class Training:
    """Settings of the fit.

    The sample has about ``max_documents`` labelled texts at most, or more if there are so
    many languages that ``least_per_language`` texts of each exceed half of that.
    """

    max_documents: int = 6000
    least_per_language: int = 20
    passes: int = 2
    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 0.02
    l2: float = 0.01
    calibration_share: float = 0.2


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, a row for each character they start at, and each text's first row.

    Texts are joined with two blanks, which also mark where a text ends. No n-gram starts
    in them, as it would reach into the next text.
    """
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    codes = np.frombuffer("  ".join([*texts, ""]).encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint32)
    one = codes * np.uint32(2654435761)
    two, three = np.zeros_like(one), np.zeros_like(one)
    two[:-1] = (one[:-1] ^ np.uint32(0x9E3779B9)) * np.uint32(2246822519) + one[1:]
    three[:-2] = (two[:-2] ^ np.uint32(0x85EBCA6B)) * np.uint32(3266489917) + one[2:]
    grams = np.stack([one, two, three], axis=1)
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(739981867)
    ends = np.cumsum(lengths + 2)
    inside = np.ones(len(codes), dtype=bool)
    inside[np.concatenate([ends - 2, ends - 1])] = False
    return (grams[inside] >> np.uint32(16)).astype(np.int64), np.cumsum(lengths) - lengths


def blocks(texts: list[str]):
    """Runs of consecutive texts that together stay near ``CHARS_AT_ONCE`` characters."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHARS_AT_ONCE:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text) + 2
    if start < len(texts):
        yield start, texts[start:]


def document_frequencies(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Texts that hold each bucket, counted over all rows; the last entry is the number of texts."""
    def partial(batches):
        total = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in chain.from_iterable(few_at_a_time(batch.column(0))):
                if text:
                    grams, _ = gram_buckets([text.lower()])
                    held = np.zeros(BUCKETS, dtype=bool)
                    held[grams] = True
                    total[:-1] += held
                    total[-1] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    counts = (texts.select(text_col).mapInArrow(partial, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(BUCKETS + 1, dtype=np.int64)
    out[counts.bucket.to_numpy(dtype=np.int64)] = counts.n.to_numpy(dtype=np.int64)
    return out


class LanguageModel:
    """Bucket weights (IDF folded in), intercepts, temperature and language names."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float = 1.0):
        self.languages, self.weights, self.bias, self.temperature = languages, weights, bias, temperature

    def logits(self, texts: list[str]) -> np.ndarray:
        out = np.tile(self.bias.astype(np.float64), (len(texts), 1))
        for first, block in blocks(texts):
            grams, starts = gram_buckets(block)
            for language in range(len(self.languages)):
                sums = np.add.reduceat(self.weights[language][grams].sum(axis=1, dtype=np.float64), starts)
                sizes = np.diff(starts, append=len(grams))
                out[first:first + len(block), language] += 100 * sums / (3 * sizes)
        return out

    def probabilities(self, texts: list[str]) -> np.ndarray:
        return softmax(self.logits(texts) / self.temperature)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_sample(sample: pd.DataFrame, idf: np.ndarray, settings: Training) -> LanguageModel:
    """Fit weights, intercepts and temperature on labelled texts (columns text, lang)."""
    languages = sorted(sample.lang.unique())
    truth = sample.lang.map({name: i for i, name in enumerate(languages)}).to_numpy()
    rows = []
    for text in sample.text:
        found, counts = np.unique(gram_buckets([text.lower()])[0], return_counts=True)
        rows.append((found, 100 * idf[found] * counts / counts.sum()))
    calibrating = np.arange(len(rows)) % round(1 / settings.calibration_share) == 0
    # One more bucket holds the intercept.
    z = np.zeros((BUCKETS + 1, len(languages)))
    squares = np.zeros_like(z)

    def weights_at(index):
        shrunk = np.sign(z[index]) * np.maximum(np.abs(z[index]) - settings.l1, 0)
        return -shrunk / ((settings.smoothing + np.sqrt(squares[index])) / settings.rate + settings.l2)

    for _ in range(settings.passes):
        for i in np.flatnonzero(~calibrating):
            found, values = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            current = weights_at(found)
            error = softmax(values @ current)
            error[truth[i]] -= 1
            gradient = values[:, None] * error
            grown = squares[found] + gradient ** 2
            z[found] += gradient - (np.sqrt(grown) - np.sqrt(squares[found])) / settings.rate * current
            squares[found] = grown
    final = weights_at(slice(None))
    model = LanguageModel(languages, np.ascontiguousarray((final[:-1] * idf[:, None]).T, dtype=np.float32), final[-1])
    left_out = np.flatnonzero(calibrating)
    logits = model.logits([sample.text.iloc[i].lower() for i in left_out])
    candidates = np.geomspace(0.05, 20, 121)
    losses = [-np.log(softmax(logits / t)[np.arange(len(left_out)), truth[left_out]] + 1e-12).mean() for t in candidates]
    model.temperature = float(candidates[int(np.argmin(losses))])
    return model


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          settings: Training = Training()) -> LanguageModel | None:
    """Learn from a table of texts, some with a language name; None if none has both.

    Every text counts towards the document frequencies. The weights are fitted on a
    bounded sample of the distinct labelled texts: half of it follows the languages'
    sizes, half is shared equally among them, so that rare languages are learned too.
    Texts are chosen by a hash, so repeated runs choose alike.
    """
    texts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    usable = texts.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    sizes = usable.select("lang", F.xxhash64("text").alias("own")).distinct().groupBy("lang").agg(F.count("*").alias("n")).toPandas()
    if sizes.empty:
        return None
    half = settings.max_documents / 2
    sizes["share"] = half / sizes.n.sum() + max(half / len(sizes), settings.least_per_language) / sizes.n
    # From an Arrow table, as Spark needs no Python workers to read it.
    shares = labelled.sparkSession.createDataFrame(pa.Table.from_pandas(sizes[["lang", "share"]], preserve_index=False), "lang string, share double")
    choice = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = usable.join(F.broadcast(shares), "lang").where(choice < F.col("share")).select("text", "lang").distinct().toPandas()
    sample = sample.assign(order=pd.util.hash_pandas_object(sample.text, index=False)).sort_values(["order", "lang"])
    frequencies = document_frequencies(texts)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    return fit_sample(sample.reset_index(drop=True), idf, settings)


def likeliest(texts: pa.Array, model: LanguageModel | None) -> pa.Array:
    """Language and score of each text; see ``identify``."""
    langs, scores = [], []
    for some in few_at_a_time(texts):
        own, sure = np.full(len(some), UNDETERMINED, dtype=object), np.zeros(len(some))
        lowered = [text.lower() if text else "" for text in some]
        known = [i for i, text in enumerate(lowered) if any(map(str.isalpha, text))] if model else []
        if known:
            chances = model.probabilities([lowered[i] for i in known])
            own[known] = np.array(model.languages, dtype=object)[chances.argmax(axis=1)]
            sure[known] = chances.max(axis=1)
        langs += own.tolist()
        scores += sure.tolist()
    return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


def identify(text: Column | str, model: LanguageModel | None) -> Column:
    """Struct ``lang``, ``score``: the likeliest learned language and its calibrated probability.

    Null texts, texts without a letter, and every text if nothing could be
    learned give ``und`` with score 0.
    """
    @arrow_udf("lang string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        return likeliest(texts, model)

    return identified(text)


def keep_identified(documents: DataFrame, model: LanguageModel | None, least_score: float = 0.5,
                    text_col: str = "text") -> DataFrame:
    """Rows whose text is in a learned language with at least ``least_score``; columns unchanged."""
    found = identify(F.col(text_col), model)
    name = "_identified"
    while name in documents.columns:
        name += "_"
    judged = documents.withColumn(name, found)
    return judged.where((F.col(f"{name}.lang") != UNDETERMINED) & (F.col(f"{name}.score") >= least_score)).drop(name)
