"""Toxicity scores from a weighted finite-state grammar over clauses.

Five small transducers read a clause word by word: insults and threats give
weight, a target before them (a person spoken to or about) raises it, a negation
lowers it, and reported speech lowers what follows. Their composition is one
deterministic machine, built once, whose state is the tuple of the parts' states.
Another machine reads the clause backwards and raises matches that a target follows.
A text's score rests on the weights of its matched clauses, not on single words.

Closed classes of words (targets, negations, verbs of speech) are given below, and
threats as stems with the endings that inflect them. The insults of a corpus and the final calibration are learned from
labelled texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from optlake.llm.tables import few_at_a_time, materialise

# Words of the closed classes in English, German, French and Spanish.
TARGETS = """you your yourself he she they him her them his their people everyone
du dich dir dein deine ihr euch sie er ihn ihm leute
tu toi te ton ta vous votre il elle ils elles lui leur
tú ti usted ustedes él ella ellos ellas vosotros""".split()
NEGATIONS = """not no never neither nor without isn't aren't wasn't don't doesn't didn't
nicht kein keine keinen nie niemals ohne
ne pas jamais aucun aucune sans
nunca jamás ningún ninguna sin tampoco""".split()
SPEECH = """said says say saying told tells wrote writes quoted reported claimed called
sagte sagt schrieb behauptete nannte
dit disait écrit affirmé appelé
dijo dice escribió afirmó llamó""".split()
# Stems of threatening verbs, their regular endings ("-" for none), and forms that follow no rule.
THREATS = [
    ("kill murder hurt destroy beat burn shoot stab stabb", "- s ed ing en", "shot"),
    ("töt ermord verletz", "en e t et est te ete eten", "getötet verletzt umbringen umbringe umgebracht"),
    ("tu assassin frapp", "er e es ent é ée és ées era erai eront", "détruire détruis détruit détruira détruirai"),
    ("mat asesin golpe", "ar o a as an é ó aron aré ará arán ado ada ando", "destruir destruyo destruye destruyó destruiré"),
]

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
TOKENS = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:\n]")
CLAUSE_ENDS = frozenset(".!?;:\n")


@dataclass(frozen=True)
class Transducer:
    """``step[state][symbol]`` is the next state and the factor it puts on a match at that symbol."""

    step: tuple[tuple[tuple[int, float], ...], ...]


def countdown(trigger: int, span: int, factor: float) -> Transducer:
    """After ``trigger``, matches within the next ``span`` words are multiplied by ``factor``."""
    def row(left: int):
        return tuple((span if symbol == trigger else max(left - 1, 0), factor if left else 1.0) for symbol in range(6))

    return Transducer(tuple(row(left) for left in range(span + 1)))


def matches(symbol: int, weight: float) -> Transducer:
    """One state that gives ``weight`` at ``symbol`` and leaves other symbols alone."""
    return Transducer((tuple((0, weight if read == symbol else 1.0) for read in range(6)),))


def compose(*parts: Transducer) -> Transducer:
    """The machine that runs all parts side by side and multiplies their factors."""
    states = list(product(*(range(len(part.step)) for part in parts)))
    number = {state: i for i, state in enumerate(states)}
    rows = []
    for state in states:
        row = []
        for symbol in range(6):
            moves = [part.step[own][symbol] for part, own in zip(parts, state)]
            row.append((number[tuple(to for to, _ in moves)], float(np.prod([factor for _, factor in moves]))))
        rows.append(tuple(row))
    return Transducer(tuple(rows))


def threat_words() -> set[str]:
    """All forms of the threatening verbs."""
    regular = {stem + ending.strip("-") for stems, endings, _ in THREATS for stem in stems.split() for ending in endings.split()}
    return regular.union(*(others.split() for _, _, others in THREATS))


@lru_cache(maxsize=1)
def grammar() -> Transducer:
    """Reads a clause from its first word to its last."""
    return compose(matches(INSULT, 1.0), matches(THREAT, 0.5), countdown(TARGET, 4, 1.5),
                   countdown(NEGATION, 3, 0.3), countdown(REPORT, 12, 0.6))


@lru_cache(maxsize=1)
def backward_grammar() -> Transducer:
    """Reads a clause from its last word to its first: a target raises the match that it follows closely."""
    return countdown(TARGET, 2, 1.5)


@dataclass(frozen=True)
class Training:
    """Settings of the fit. ``max_documents`` bounds the sample of labelled texts."""

    max_documents: int = 16000
    least_documents: int = 5
    least_log_odds: float = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults with their weights, and the calibration of a text's clause weights."""

    insults: dict[str, float] = field(default_factory=dict)
    calibration: tuple[float, ...] = (-3.0, 2.0, 1.0)

    def lexicon(self) -> dict[str, tuple[int, float]]:
        out = {word: (INSULT, weight) for word, weight in self.insults.items()}
        for symbol, words in ((THREAT, threat_words()), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, SPEECH)):
            out.update((word, (symbol, 1.0)) for word in words if word not in out)
        return out


def clause_weights(text: str, lexicon: dict[str, tuple[int, float]], clause_ends=CLAUSE_ENDS) -> list[float]:
    """Weight of each clause that holds an insult or a threat."""
    tokens = TOKENS.findall(text.lower())
    symbols = list(map(lexicon.get, tokens))
    hits = [i for i, found in enumerate(symbols) if found and found[0] <= THREAT]
    step, back, out, done = grammar().step, backward_grammar().step, [], -1
    for hit in hits:
        if hit < done:
            continue
        start = hit
        while start > 0 and tokens[start - 1] not in clause_ends:
            start -= 1
        end = hit
        while end < len(tokens) and tokens[end] not in clause_ends:
            end += 1
        clause = [found or (OTHER, 0.0) for found in symbols[start:end]]
        state, followed = 0, []
        for symbol, _ in reversed(clause):
            state, factor = back[state][symbol]
            followed.append(factor)
        state, weight = 0, 0.0
        for (symbol, own), raised in zip(clause, reversed(followed)):
            state, factor = step[state][symbol]
            if symbol == INSULT or symbol == THREAT:
                weight += own * factor * raised
        out.append(weight)
        done = end
    return out


def features(text: str | None, lexicon: dict[str, tuple[int, float]]) -> tuple[float, float, float]:
    """Intercept, heaviest clause, and all clauses together (on a log scale)."""
    weights = clause_weights(text, lexicon) if text else []
    return (1.0, min(max(weights), 3.0), float(np.log1p(sum(weights)))) if weights else (1.0, 0.0, 0.0)


def marked(texts: pd.Series) -> pd.DataFrame:
    """A hash of each text, and its smallest 5-word run in three different hash orders."""
    marks = []
    for text in texts:
        words = text.lower().split()
        runs = pd.util.hash_array(np.array([" ".join(words[j:j + 5]) for j in range(max(1, len(words) - 4))], dtype=object))
        marks.append([(runs * np.uint64(odd)).min().view(np.int64) for odd in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)])
    return pd.DataFrame({"place": pd.util.hash_pandas_object(texts, index=False).to_numpy().view(np.int64), "marks": marks})


def distinct_words(texts: pd.Series) -> pd.Series:
    return pd.Series([list(set(TOKENS.findall(text.lower())) - CLAUSE_ENDS) for text in texts])


def distinct_enough(marks: list[tuple[int, int, int]]) -> list[int]:
    """Positions of texts that share no smallest 5-word run with an earlier one.

    So a group of near copies leaves only a few members and its rare words don't
    look like a corpus-wide habit.
    """
    seen, kept = set(), []
    for i, own in enumerate(marks):
        own = set(enumerate(own))
        if not own & seen:
            kept.append(i)
        seen |= own
    return kept


def in_order(rows: DataFrame) -> pd.DataFrame:
    """The rows at the driver, sorted by place (as a number without sign) and label."""
    found = rows.toPandas()
    return found.assign(order=found.place.to_numpy().view(np.uint64)).sort_values(["order", "toxic"]).reset_index(drop=True)


def fit_sample(sample: DataFrame, settings: Training = Training()) -> ToxicityModel:
    """Learn insults and calibration from distinct labelled texts (columns text, toxic).

    Only hashes, counts of words and features come to the driver, never the texts.
    """
    placed = materialise(sample.withColumn("found", pandas_udf(marked, "place long, marks array<long>")("text")).select("text", "toxic", "found.*"), "labelled-texts")
    known = in_order(placed.select("place", "toxic", "marks"))
    kept = known.iloc[distinct_enough(known.marks.tolist())]
    toxic, clean = max(1, int((kept.toxic == 1).sum())), max(1, int((kept.toxic != 1).sum()))
    # From an Arrow table, as Spark needs no Python workers to read it.
    chosen = sample.sparkSession.createDataFrame(pa.Table.from_pandas(kept[["place", "toxic"]], preserve_index=False), "place long, toxic int")
    words = placed.join(F.broadcast(chosen), ["place", "toxic"]).select("toxic", F.explode(pandas_udf(distinct_words, "array<string>")("text")).alias("word"))
    counts = words.groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("clean"))
    insults = {}
    for word, n, others in counts.where(F.col("toxic") >= settings.least_documents).collect():
        odds = np.log((n + 0.5) / (toxic + 1)) - np.log((others + 0.5) / (clean + 1))
        if odds >= settings.least_log_odds:
            insults[word] = float(min(odds, 6.0) / 3)
    lexicon = ToxicityModel(insults).lexicon()

    @pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(text, lexicon) for text in texts])

    found = in_order(placed.select("place", "toxic", measured("text").alias("features")))
    rows, truth = np.array(found.features.tolist()), (found.toxic == 1).to_numpy(dtype=float)
    # Newton's method on the log loss with a small ridge.
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-rows @ weights))
        slope = rows.T @ (chance - truth) + 0.5 * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.5 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return ToxicityModel(insults, tuple(map(float, weights)))


def sample_labels(labels: DataFrame, id_col: str = "doc_id", settings: Training = Training()) -> DataFrame:
    """At most about ``settings.max_documents`` labelled ids, chosen by a hash, to join with texts.

    Sampling before the join keeps the labels small enough to broadcast, so no text is shuffled.
    """
    share = min(1_000_000, int(1_000_000 * settings.max_documents / max(labels.count(), 1)))
    return labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < share)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
          settings: Training = Training()) -> ToxicityModel:
    """Learn from texts labelled 1 (toxic) or 0, on at most about ``settings.max_documents`` of them.

    The sample is chosen by a hash of the text. Without any labelled text the
    model knows threats only and uses default calibration.
    """
    usable = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).dropna()
    n = usable.count()
    if not n:
        return ToxicityModel()
    share = min(1_000_000, int(1_000_000 * settings.max_documents / n))
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share).distinct()
    return ToxicityModel() if sample.isEmpty() else fit_sample(sample, settings)


def score(text: Column | str, model: ToxicityModel) -> Column:
    """Chance (0 to 1) that a text is toxic; null and empty texts get that of a text without matches."""
    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        lexicon = model.lexicon()
        rows = np.array([features(text, lexicon) for some in few_at_a_time(texts) for text in some]).reshape(-1, len(model.calibration))
        return pa.array(1 / (1 + np.exp(-rows @ np.array(model.calibration))))

    return scored(text)


def reject_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """Rows scoring below ``threshold``; columns unchanged."""
    return documents.where(score(F.col(text_col), model) < threshold)
