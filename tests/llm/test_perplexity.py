import re
from collections import Counter, defaultdict
from math import exp, log

import numpy as np
import pytest

from optlake.llm import perplexity
from optlake.llm.perplexity import Places, Settings, judge

DOCUMENTS = "doc_id long, text string, lang string, kept int"


def interpolated(texts, order):
    """Modified Kneser-Ney perplexity of each text, from dictionaries of byte strings."""
    runs = [[(b"\0" * (order - 1) + text.encode())[i:i + order] for i in range(len(text.encode()))] for text in texts]
    counts = {order: Counter(run for own in runs for run in own)}
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(run[1:] for run in counts[size + 1])
    lost = {}
    for size, own in counts.items():
        n = Counter(own.values())
        for times in (1, 2, 3):
            exact = times - (times + 1) * n[1] / (n[1] + 2 * n[2]) * n[times + 1] / n[times] if n[times] and n[1] + n[2] else 0
            lost[size, times] = exact if 0 < exact < times else times / 2
    after = {size: defaultdict(list) for size in counts}
    for size, own in counts.items():
        for run, n in own.items():
            after[size][run[:-1]].append(n)

    def p(run):
        if not run:
            return 1 / 256
        size, same = len(run), after[len(run)][run[:-1]]
        passed = sum(lost[size, min(n, 3)] for n in same)
        n = counts[size][run]
        return (n - lost[size, min(n, 3)] + passed * p(run[1:])) / sum(same)

    return [exp(-sum(log(p(run)) for run in own) / len(own)) for own in runs]


@pytest.mark.parametrize("shard_runs", [1 << 20, 500])
def test_perplexities_equal_a_model_of_dictionaries(spark, monkeypatch, shard_runs):
    monkeypatch.setattr(perplexity, "BYTES_AT_ONCE", 100)
    made = np.random.default_rng(5)
    texts = {lang: ["".join(made.choice(list(letters), size=made.integers(1, 400))) for _ in range(12)]
             for lang, letters in (("en", "ab \n"), ("fr", "abé ç"))}
    rows = [(i, text, lang, 0) for lang, own in texts.items() for i, text in enumerate(own)]
    found = judge(spark.createDataFrame(rows, DOCUMENTS).repartition(3), settings=Settings(order=4, shard_runs=shard_runs))
    by_text = {row.doc_id: row.perplexity for row in found.where("doc_id < 12").groupBy("doc_id").agg({"perplexity": "sum"}).toDF("doc_id", "perplexity").collect()}
    expected = [sum(both) for both in zip(*(interpolated(own, 4) for own in texts.values()))]
    assert [by_text[i] for i in range(12)] == pytest.approx(expected, rel=1e-5)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_measures_of_odd_texts(spark):
    texts = ["", " \n\n ", "a b c a b c", "a\nb\na \na\n\n\nb", "é ü |x| #1\x1cy", "one two " * 3000, "w" * 70_000, "a b c d b c a b"]
    rows = [(i, text, None, 0) for i, text in enumerate(texts)] + [(None, None, "en", 0), (3, texts[3], None, 0)]
    found = {(row.doc_id, row.n_words): row for row in judge(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert judge(spark.createDataFrame(rows, DOCUMENTS)).count() == len(rows)
    for i, text in enumerate(texts):
        own, lines = words(text), [line for line in text.split("\n") if words(line)]
        windows = Counter(zip(own, own[1:], own[2:]))
        held = {place + offset for place, window in enumerate(zip(own, own[1:], own[2:])) if windows[window] > 1 for offset in range(3)}
        row = found[i, len(own)]
        assert (row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            sum(map(len, own)), sum(text.count(symbol) for symbol in "#*$%&|<>"), len(lines) - len(set(lines)), len(held))
        assert row.base_failed == (len(own) < 50 or 2 * len(held) > len(own)) and not (row.base_failed and row.kept)
    assert found[None, 0].perplexity is None and not found[None, 0].kept
    assert judge(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_bands_reject_both_sides_in_each_language(spark):
    """Invented prose passes; noise, and one word over and over with small changes, do not."""
    made = np.random.default_rng(7)
    prose = {lang: made.choice(["".join(made.choice(list(letters), size=4)) for _ in range(300)], size=(60, 200)) for lang, letters in (("en", "aeiostn"), ("de", "uüklrm"))}
    rows = [(i, " ".join(own), lang, 0) for lang, texts in prose.items() for i, own in enumerate(texts)]
    noise = " ".join("".join(chr(code) for code in made.integers(33, 126, size=5)) for _ in range(200))
    rows += [(100, noise, "en", 0), (100, " ".join(prose["en"][0]), "de", 0), (100, " ".join(f"{'a' * n}" for n in range(1, 120)), "en", 0)]
    found = judge(spark.createDataFrame(rows, DOCUMENTS)).groupBy("doc_id").agg({"kept": "max"}).toDF("doc_id", "kept").collect()
    assert {row.doc_id: row.kept for row in found} == {**dict.fromkeys(range(60), True), 100: False}


def test_every_hash_is_found_in_few_steps():
    rng = np.random.default_rng(4)
    spread = np.unique(rng.integers(0, 1 << 64, 100_000, dtype=np.uint64))
    for hashes in (spread, spread[:1], np.array([0, 1, 2, 3, (1 << 64) - 1], dtype=np.uint64)):
        places = Places(hashes)
        assert (places.of(hashes) == np.arange(len(hashes))).all()
        others = rng.integers(0, 1 << 64, 1000, dtype=np.uint64)
        assert ((hashes[places.of(others)] == others) == np.isin(others, hashes)).all()
    assert Places(spread).steps <= 5
