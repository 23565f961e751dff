"""Prepare the documents of a table folder for language-model training.

Toxic documents go first, then those in no known language, then all but one of each
group of near duplicates, then passages that earlier documents hold; what remains is
packed into training windows. Each stage's result is written to the shared
checkpoint folder and read back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake.llm import language_id, near_dedup, packing, substring_dedup, toxicity
from optlake.llm.queries import byte_bpe_file, language_model, toxicity_model
from optlake.llm.tables import materialise, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go; null and empty texts are not toxic and stay."""
    return toxicity.reject_toxic(docs, toxicity_model(docs, read_table(spark, sf_dir, "labels")))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents go whose language is none of the learned ones, or uncertain, also those without any letter."""
    return language_id.keep_identified(docs, language_model(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id stays."""
    return near_dedup.keep_one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that a document with a smaller id holds go; ``n_chars``, if there, follows.

    Texts that lose nothing stay as they are, line breaks included.
    """
    others = [name for name in docs.columns if name != "text"]
    rows = docs.select("doc_id", "text", F.struct(*(F.col(f"`{name}`") for name in others)).alias("others"))
    kept, cut = substring_dedup.remove_repeated(rows), F.col("n_removed") > 0
    columns = {name: F.col(f"others.`{name}`") for name in others} | {"text": F.when(cut, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in others:
        columns["n_chars"] = F.when(cut, F.char_length("kept_text").cast("long")).otherwise(columns["n_chars"])
    return kept.select(*(columns[name].alias(name) for name in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in training windows; a null or empty text is just its end mark."""
    return packing.pack(docs, byte_bpe_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
