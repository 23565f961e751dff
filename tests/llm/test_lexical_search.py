import re
from collections import Counter
from math import log

import numpy as np

from optlake.llm.lexical_search import Settings, rank_documents

DOCUMENTS = "doc_id long, text string, item_id int"
ITEMS = "item_id int, text string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in TERM.findall(text or "")]


def ranked(documents, items, best):
    """Every document scored for every item, one by one."""
    words = [terms(text) for _, text in documents]
    n, length = sum(map(bool, words)), sum(map(len, words))
    out = []
    for item_id, text in items:
        scores = []
        for (doc_id, _), own in zip(documents, words):
            score = 0
            for term in set(terms(text)) & set(own):
                df, tf = sum(term in other for other in words), Counter(own)[term]
                weight = int(1000 * log((2 * n + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * (10 + 90 * len(own) * n // length)))
            scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1) if score]
    return sorted(out)


def test_ranks_equal_a_search_of_every_document(spark):
    made = np.random.default_rng(3)
    vocabulary = ["Ab", "ab", "abc", "bc", "É", "é", "x1", "日本", "a_b", "c-d", "ÀB", " ", "z\x7fy"]
    documents = [(i, "".join(made.choice(vocabulary) + made.choice([" ", ", ", "\n", "--"]) for _ in range(made.integers(0, 30)))) for i in range(80)]
    documents += [(80, None), (81, ""), (82, " ab" * 5000), (83, documents[5][1])]
    items = [(1, "ab É x1"), (2, "abc 日本 ab ab"), (3, "none of these"), (4, ", ;"), (5, None), (6, "a c-d Y")]
    rows = spark.createDataFrame([(*row, 0) for row in documents], DOCUMENTS).repartition(4)
    expected = ranked(documents, items, 10)
    for settings in (Settings(), Settings(group_terms=3)):
        found = rank_documents(rows, spark.createDataFrame(items, ITEMS), settings=settings)
        assert sorted(map(tuple, found.collect())) == expected


def test_null_ids_repeated_rows_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "one two", 0), (3, "one two", 0), (3, "one two", 0), (9, "three", 0)], DOCUMENTS)
    items = spark.createDataFrame([(1, "two"), (1, "one"), (None, "three")], ITEMS)
    found = rank_documents(documents, items).orderBy("item_id", "rank").collect()
    assert [(row.item_id, row.rank, row.doc_id) for row in found] == [(None, 1, 9), (1, 1, 3), (1, 2, 3), (1, 3, None)]
    assert rank_documents(documents.limit(0), items).count() == 0
    assert rank_documents(documents, items.limit(0)).count() == 0
