"""The operators with production parameters over a folder of tables.

Each function takes (spark, folder) and returns a DataFrame over the whole table.
Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optlake.llm import (
    bpe,
    embedding_dedup,
    language_id,
    lexical_search,
    near_dedup,
    packing,
    perplexity,
    substring_dedup,
    toxicity,
    url_filter,
    whitening,
)
from optlake.llm.tables import read_table
from optlake.llm.url_filter import ALLOW, BLOCK, Rule

URL_RULES = [
    Rule("org", "/", ALLOW),
    Rule("example.org", "/es/", BLOCK),
    Rule("example.org", "/en/1", BLOCK),
    Rule("com", "/fr/", ALLOW),
    Rule("com", "/de/", BLOCK),
]


def byte_bpe_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by a checksum of the id; models never learn from them."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def language_model(documents: DataFrame) -> language_id.LanguageModel | None:
    return language_id.train(documents.where(~held_out(F.col("doc_id"))))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.train(documents.select("doc_id", "text").join(F.broadcast(toxicity.sample_labels(known)), "doc_id"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Class of equal texts and group of near duplicates of every document."""
    return near_dedup.group_near_duplicates(read_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read_table(spark, folder, "documents")
    found = language_id.identify("text", language_model(documents))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document and a digest of what remains without passages of earlier documents."""
    kept = substring_dedup.remove_repeated(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-equal embeddings with the same label."""
    return embedding_dedup.link_near_vectors(read_table(spark, folder, "embeddings"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training windows, with a checksum of their token ids."""
    pieces = packing.pack(read_table(spark, folder, "documents"), byte_bpe_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; predicted is 1 from a score of 0.3."""
    documents = read_table(spark, folder, "documents")
    model = toxicity_model(documents, read_table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to."""
    path = byte_bpe_file()
    encoded = read_table(spark, folder, "documents").select("doc_id", bpe.encode("text", path).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(bpe.decode("ids", path), 256).alias("decoded_sha256"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened coordinates of every embedding in the 32 components that explain most."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether its quality passes."""
    judged = perplexity.judge(read_table(spark, folder, "documents"))
    return judged.select("doc_id", *perplexity.MEASURES, "base_failed", "kept", "perplexity")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
