"""Stages of the corpus pipeline on a small table with planted rows. All planted texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from optlake.llm.tables import read_table

FIRST = 10 ** 12
PASSAGE = " ".join(f"harbour{i} lanterns{i}" for i in range(30))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def documents(spark, folder):
    """The table's documents, and others with greater ids and a column whose name the stages also use."""
    docs = read_table(spark, folder, "documents").drop("n_chars")
    clean = docs.join(read_table(spark, folder, "labels").where("toxic = 0"), "doc_id", "left_semi").where("lang = 'en' AND char_length(text) > 400")
    own = clean.orderBy("doc_id").first()
    texts = [own.text, own.text + " indeed", f"{PASSAGE} {own.text[:150]}", f"{own.text[150:300]} {PASSAGE}", "12345 67890", "", None]
    planted = spark.createDataFrame([(FIRST + i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    return docs.unionByName(planted, allowMissingColumns=True).withColumn("n_words", F.lit("clash"))


def planted_ids(docs):
    return {row.doc_id - FIRST for row in docs.where(F.col("doc_id") >= FIRST).select("doc_id").collect()}


def test_each_stage_takes_what_it_should(spark, folder, documents):
    docs = corpus_pipeline.drop_unidentified(spark, documents, folder)
    assert docs.columns == documents.columns and planted_ids(docs) == {0, 1, 2, 3}
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert docs.columns == documents.columns and planted_ids(docs) == {2, 3}
    cut = corpus_pipeline.drop_repeated_passages(spark, docs, folder)
    assert cut.columns == documents.columns and cut.count() == docs.count()
    held = {row.doc_id - FIRST: row for row in cut.where(F.col("doc_id") >= FIRST).collect()}
    assert "harbour7" in held[2].text and "harbour7" not in held[3].text and held[3].n_words == "clash"
    packed = corpus_pipeline.pack(spark, cut, folder).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert packed.count() == cut.count() and packed.where("n <> all").count() == 0


def test_toxic_documents_go_and_clean_ones_stay(spark, data_dir):
    """The smallest tables hold too few toxic texts to learn from."""
    folder = f"{data_dir}/sf0.1"
    documents = read_table(spark, folder, "documents")
    kept = corpus_pipeline.drop_toxic(spark, documents.unionByName(documents.limit(1).withColumns({"doc_id": F.lit(-1), "text": F.lit(None)})), folder)
    assert kept.columns == documents.columns and kept.where("doc_id = -1").count() == 1
    labels = read_table(spark, folder, "labels").join(documents, "doc_id", "left_semi")
    stay = {row.toxic: row.share for row in labels.join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
            .groupBy("toxic").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert stay[0] > 0.97 and stay[1] < 0.1
