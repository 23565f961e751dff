"""Operators on texts against brute-force versions, round trips and held-out rows. All texts are made up for the tests."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from optlake.llm import bpe, language_id, near_dedup, order_minhash, packing, substring_dedup, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SYLLABLES = "the and ing ion ka lo mi ra su te vo an er".split()


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def corpus():
    """Texts with copies, edited copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(30)]
    passage = prose(rng, 40)
    texts += [texts[4], texts[4], texts[9] + " more", f"{prose(rng, 50)}\n{passage} {prose(rng, 30)}", f"{passage}\t{prose(rng, 60)}"]
    texts += [passage + " " + passage, None, "", " \n\t ", "word", "a b", "same " * 500, "x" * 50_000, "é ü 漢字 🙂 <|endoftext|> don't"]
    return list(enumerate(texts, start=10))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(number, text, "clash", "clash") for number, text in corpus()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, ids string").repartition(5)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_encoding_equals_the_tokenizers_library_and_round_trips(documents, nothing):
    rows = documents.select("text", bpe.encode("text", TOKENIZER).alias("own")).withColumn("back", bpe.decode("own", TOKENIZER)).collect()
    library = Tokenizer.from_file(TOKENIZER)
    for row in rows:
        wanted = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.own, "<u4").tolist() == wanted
        assert row.back == (row.text or "")
    assert nothing.select(bpe.encode("text", TOKENIZER)).count() == 0


def test_long_words_and_rows_of_words_merge_alike():
    codec = bpe.BytePairCodec(TOKENIZER)
    words = ["".join(random.Random(i).choices("abet hin", k=60)) for i in range(200)]
    rows = codec.encode(words)
    bpe_rows, bpe.LONGEST_ROW = bpe.LONGEST_ROW, 0
    try:
        assert bpe.BytePairCodec(TOKENIZER).encode(words) == rows
    finally:
        bpe.LONGEST_ROW = bpe_rows


def test_fingerprints_follow_edits(spark):
    rng = random.Random(1)
    one, other = prose(rng, 200), prose(rng, 200)
    words = one.split()
    texts = {"same": one, "edited": " ".join(words[:190] + ["new"] * 10), "half": one[:len(one) // 2] + other[:len(other) // 2],
             "moved": " ".join(words[100:] + words[:100]), "other": other, "empty": "", "null": None, "short": "ab"}
    rows = spark.createDataFrame([(k, v, one) for k, v in texts.items()], "name string, text string, first string")
    found = {row.name: row.near for row in rows.select("name", order_minhash.likeness(
        order_minhash.fingerprint("text"), order_minhash.fingerprint("first")).alias("near")).collect()}
    assert found["same"] == 1 and found["edited"] > found["half"] > found["other"]
    assert found["moved"] < found["edited"] and found["empty"] == found["null"] == 0


def removed_by_brute_force(rows, window):
    first, out = {}, {}
    split = [(number, (text or "").encode().split()) for number, text in rows]
    for number, words in sorted(split):
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at:at + window]), number)
    for number, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at:at + window])] < number:
                gone.update(range(at, at + window))
        out[number] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


@pytest.mark.parametrize("bits", [29, 16])
def test_repeated_passages_equal_brute_force_whatever_the_bitmap(documents, nothing, bits):
    settings = substring_dedup.Settings(least_bitmap_bits=16, most_bitmap_bits=bits, cell_bits=18 if bits == 16 else 42)
    kept = substring_dedup.remove_repeated(documents, settings=settings)
    assert kept.columns == ["doc_id", "text", "ids", "n_words", "n_removed", "kept_text"]
    found = {row.doc_id: (row.n_words, row.n_removed, row.kept_text) for row in kept.collect()}
    assert found == removed_by_brute_force(corpus(), 13)
    assert substring_dedup.remove_repeated(nothing).count() == 0


def test_passages_go_whatever_the_other_columns_are_called(spark):
    rng = random.Random(2)
    passage = prose(rng, 20)
    names = ["doc_id", "row", "starts", "runs", "kept", "_key", "a.b"]
    rows = [(i, *"uvwxyz", f"{passage} {prose(rng, 5)}") for i in (1, 2, None)]
    kept = substring_dedup.remove_repeated(spark.createDataFrame(rows, [*names, "text"])).collect()
    assert {row.doc_id: row.n_removed for row in kept} == {1: 0, 2: 20, None: 0}
    assert all(row[name] == value for row in kept for name, value in zip(names[1:], "uvwxyz"))


def brute_force_groups(rows):
    shingles = {}
    for number, text in rows:
        words = (text or "").split()
        shingles[number] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {number}
    root = {number: number for number in shingles}

    def find(number):
        while root[number] != number:
            number = root[number]
        return number

    for a in shingles:
        for b in shingles:
            if a < b and len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {number: find(number) for number in shingles}


def test_near_duplicate_groups_equal_brute_force(spark, documents, nothing):
    found = {row.doc_id: row.group_id for row in near_dedup.group_near_duplicates(documents).collect()}
    assert found == brute_force_groups(corpus())
    kept = near_dedup.keep_one_of_each(documents)
    assert kept.columns == documents.columns and {row.doc_id for row in kept.collect()} == set(found.values())
    assert near_dedup.group_near_duplicates(nothing).count() == 0
    # Many edited copies of one text: some are alike only through others.
    rng = random.Random(5)
    base = prose(rng, 120).split()
    rows = [(i, " ".join("new%d" % rng.randint(0, 9) if rng.random() < 0.02 else word for word in base)) for i in range(60)]
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    small_blocks = near_dedup.Settings(block=7)
    found = {row.doc_id: row.group_id for row in near_dedup.group_near_duplicates(copies, settings=small_blocks).collect()}
    assert found == brute_force_groups(rows)


def test_one_row_stays_of_each_text_whatever_its_id(spark):
    rng = random.Random(11)
    one, two, three, four = (prose(rng, 60) for _ in range(4))
    rows = [(None, one), (None, two), (5, two), (6, three), (6, three), (7, four), (7, one + " " + four), (8, ""), (8, ""), (9, None), (None, None)]
    kept = near_dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    wanted = [(None, one), (5, two), (6, three), (7, four), (7, one + " " + four), (8, ""), (9, None), (None, None)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, wanted))


def test_signatures_estimate_the_exact_similarity():
    rng = np.random.default_rng(2)
    one = np.sort(rng.integers(1, 1 << 62, 300).astype(np.uint64))
    other = np.sort(np.concatenate([one[:240], rng.integers(1, 1 << 62, 60).astype(np.uint64)]))
    weights, more = rng.uniform(1, 3, 300), rng.uniform(1, 3, 300)
    lanes = [near_dedup.signatures(np.zeros(300, np.int64), h, w, 1, 5000)[0] for h, w in ((one, weights), (other, more))]
    exact = near_dedup.probability_jaccard(one, weights, other, more)
    v, w = dict(zip(one.tolist(), weights)), dict(zip(other.tolist(), more))
    brute = sum(1 / sum(max(v.get(j, 0) / v[i], w.get(j, 0) / w[i]) for j in v.keys() | w.keys()) for i in v.keys() & w.keys())
    assert exact == pytest.approx(brute) and (lanes[0] == lanes[1]).mean() == pytest.approx(exact, abs=0.03)


def test_packing_keeps_every_token_once(documents, nothing):
    pieces = packing.pack(documents, TOKENIZER, settings=packing.Settings(window=128, block_tokens=3000)).toPandas()
    library = Tokenizer.from_file(TOKENIZER)
    assert set(pieces.doc_id) == {number for number, _ in corpus()}
    for number, text in corpus():
        own = pieces[pieces.doc_id == number].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert (own.length.cumsum() - own.length == own.start).all() and (own.doc_tokens == len(ids)).all()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert all(n <= 128 and n & (n - 1) == 0 for n in ordered.groupby("sequence_id").length.sum())
    assert packing.pack(nothing, TOKENIZER).count() == 0


def test_neighbours_from_anywhere_in_the_table_share_a_window(spark):
    rng = random.Random(5)
    encoder = packing.encoder(TOKENIZER)
    words = [word for word in map(encoder.decode, ([number] for number in range(300, 40_000))) if word[0] == " " and word[1:].isalpha()]
    rows = []
    for pair in range(400):
        own = rng.sample(words, 16)
        rows += [(2 * pair + i, "".join(rng.sample(own, 10) + rng.choices(words[:20], k=15))) for i in (0, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    pieces = packing.pack(table, TOKENIZER, settings=packing.Settings(window=1024, block_tokens=1024)).toPandas()
    windows = pieces.groupby("doc_id").sequence_id.agg(set)
    assert np.mean([bool(windows[2 * pair] & windows[2 * pair + 1]) for pair in range(400)]) > 0.8


def test_best_neighbours_in_a_group_equal_brute_force():
    rng = np.random.default_rng(2)
    documents = [rng.zipf(1.4, rng.integers(1, 60)) % 200 for _ in range(40)]
    rows = np.array([*range(39), 0])
    documents[39] = documents[0]
    idf, mean = rng.random(200).astype(np.float32), 30.0
    terms, counts = zip(*(np.unique(ids, return_counts=True) for ids in documents))

    def score(seed, other):
        norm = 1.2 * (0.25 + 0.75 * len(documents[other]) / mean)
        found = dict(zip(terms[other].tolist(), counts[other].tolist()))
        return sum(idf[t] * found[t] * 2.2 / (found[t] + norm) for t in terms[seed].tolist() if t in found)

    wanted = [max(score(seed, other) for other in range(40) if rows[other] != rows[seed]) for seed in range(40)]
    for rare in (0, 3, 100):
        best, scores = packing.best_of(rows, list(terms), list(counts), idf, mean, packing.Settings(rare=rare))
        assert scores == pytest.approx(wanted, rel=1e-4)
        assert (rows[best] != rows).all()


def test_retrieval_prefers_documents_with_the_same_rare_tokens():
    blocks = [np.array(ids, dtype="<u2") for ids in ([1, 2, 3, 900, 901], [1, 2, 3, 4, 5], [1, 900, 901, 7, 8], [1, 2, 3, 4, 6])]
    held = np.bincount(np.concatenate([np.unique(ids) for ids in blocks]), minlength=1000)
    index = packing.Index(blocks, np.log1p((4 - held + 0.5) / (held + 0.5)).astype(np.float32), 5.0, packing.Settings())
    assert index.neighbours(0, np.array([True, False, False, False]))[0] == 2


def test_retrieval_uses_all_tokens_of_a_long_seed():
    seed, shared = np.arange(1, 41), np.arange(21, 41)
    documents = [np.array(ids, dtype="<u2") for ids in (seed, [1, 900], shared)]
    idf = np.where(np.arange(1000) <= 20, 2.0, 1.0).astype(np.float32)
    index = packing.Index(documents, idf, 20.0, packing.Settings())
    assert index.neighbours(0, np.array([True, False, False])).tolist() == [2, 1]


def test_neighbours_have_bm25_scores_of_all_shared_tokens():
    rng = np.random.default_rng(3)
    documents = [(rng.zipf(1.3, rng.integers(1, 80)) % 300).astype("<u2") for _ in range(90)]
    idf, used = rng.random(300).astype(np.float32), rng.random(90) < 0.3
    index = packing.Index(documents, idf, 40.0, packing.Settings())
    index.score([4, 8])
    for seed in (4, 8, 15):
        scores = np.zeros(90)
        for number, ids in enumerate(documents):
            shared, n = np.unique(ids[np.isin(ids, documents[seed])], return_counts=True)
            scores[number] = (idf[shared] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(ids) / 40))).sum() * (not used[number])
        found = index.neighbours(seed, used)
        assert set(found) == set(np.flatnonzero(scores)) and scores[found] == pytest.approx(np.sort(scores[found])[::-1], rel=1e-5)
        assert index.neighbours(seed, used, 5).tolist() == found[:5].tolist()


def test_distinct_tokens_keep_their_counts_in_few_bytes():
    for most, width in ((255, 1), (256, 2), (70_000, 4)):
        terms, counts = packing.distinct(np.repeat(np.array([7, 3, 9], dtype="<u2"), [most, 1, 2]))
        assert terms.tolist() == [3, 7, 9] and np.frombuffer(counts, f"<u{width}").tolist() == [1, most, 2]


def test_language_of_held_out_texts(spark, nothing):
    rng = random.Random(7)
    words = {"aa": "kata moro lipa suna", "bb": "schrunk pflitz wurgt krampf", "cc": "éloù çaré pêtu ànoè"}
    rows = [(" ".join(rng.choices(own.split(), k=rng.randint(3, 40))), lang) for lang, own in words.items() for _ in range(60)]
    table = spark.createDataFrame(rows + [(None, "aa"), ("kata", None), ("123", "aa")], "text string, lang string")
    model = language_id.train(table)
    tests = spark.createDataFrame([("suna lipa kata", "aa"), ("krampf wurgt", "bb"), ("pêtu éloù", "cc"), (None, "und"), ("", "und"), ("12 !", "und")],
                                  "text string, wanted string")
    for row in tests.select("wanted", language_id.identify("text", model).alias("found")).collect():
        assert row.found.lang == row.wanted and 0 <= row.found.score <= 1
    assert language_id.train(table.limit(0)) is None
    assert tests.select(language_id.identify("text", None).alias("found")).where("found.lang = 'und'").count() == 6
    assert language_id.keep_identified(tests, model).columns == tests.columns
    assert language_id.keep_identified(tests, model).count() == 3


def test_rare_languages_are_learned(spark):
    rng = random.Random(8)
    words = {"aa": "kata moro lipa suna", "bb": "schrunk pflitz wurgt krampf"}
    rows = [(" ".join(rng.choices(words[lang].split(), k=12)), lang) for lang, n in (("aa", 4000), ("bb", 12)) for _ in range(n)]
    model = language_id.train(spark.createDataFrame(rows + [("kata kata", "aa")] * 3000, "text string, lang string"),
                              settings=language_id.Training(max_documents=100))
    assert model.languages == ["aa", "bb"]


def test_clause_weights_follow_target_negation_and_reported_speech():
    lexicon = toxicity.ToxicityModel({"fool": 1.0}).lexicon()
    weigh = lambda text: sum(toxicity.clause_weights(text, lexicon))
    assert weigh("You fool.") > weigh("A fool.") > weigh("She said a fool") * 1.0 > 0
    assert weigh("not a fool") < weigh("a fool") and weigh("Not now. A fool.") == weigh("A fool.")
    assert toxicity.clause_weights("A fool; fine words. Fool!", lexicon) == [1.0, 1.0] and weigh("fine words") == 0


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(8)
    # "grubbel" and "snark" are made-up insults.
    rows = [(f"{prose(rng, 20)} {rng.choice(['grubbel', 'snark']) if toxic else 'fine'} {prose(rng, 20)}", toxic) for toxic in (0, 1) for _ in range(80)]
    model = toxicity.train(spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, toxic int"))
    tests = spark.createDataFrame([("You snark", True), (prose(rng, 30), False), (None, False), ("", False), ("a grubbel here", True)], "text string, wanted boolean")
    for row in tests.select("wanted", toxicity.score("text", model).alias("score")).collect():
        assert (row.score >= 0.3) == row.wanted
    assert toxicity.reject_toxic(tests, model).count() == 3
    empty = toxicity.train(spark.createDataFrame([], "text string, toxic int"))
    assert tests.select(toxicity.score("text", empty).alias("score")).where("score BETWEEN 0 AND 1").count() == 5


def test_threats_weigh_more_beside_a_target_and_in_any_form():
    """Threats made up for the test."""
    lexicon = toxicity.ToxicityModel().lexicon()
    weigh = lambda text: sum(toxicity.clause_weights(text, lexicon))
    assert weigh("I will kill you") > weigh("I will kill time") > weigh("I will not kill time") > 0
    assert min(map(weigh, ["He killed her", "they are beating him", "ich töte dich", "je te tuerai", "te mataré"])) > weigh("killing time")
    assert weigh("I will kill time. You wait") == weigh("I will kill time")


def test_a_language_score_does_not_depend_on_the_texts_around():
    rng = np.random.default_rng(2)
    model = language_id.LanguageModel(["a", "b"], rng.normal(size=(2, language_id.BUCKETS)).astype(np.float32), np.zeros(2))
    alone = model.logits(["ja"])[0]
    for other in ("xy", "qk", "a much longer text"):
        assert model.logits(["ja", other])[0] == pytest.approx(alone) and model.logits([other, "ja"])[1] == pytest.approx(alone)


def test_packing_takes_a_million_blanks(spark):
    text = "a" + " " * 1_100_000 + "b\n" + "\n" * 1_100_000
    ids = packing.token_ids(text, TOKENIZER)
    assert ids.tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    pieces = packing.pack(spark.createDataFrame([(1, text), (2, "a b")], "doc_id long, text string"), TOKENIZER)
    assert {row.doc_id: row.n for row in pieces.groupBy("doc_id").agg({"length": "sum"}).toDF("doc_id", "n").collect()} == {1: len(ids) + 1, 2: 3}


def test_toxicity_is_learned_without_texts_at_the_driver(spark, monkeypatch):
    # Made up for the test.
    rows = [(f"you are a blorf number {i} of all that came here", 1) for i in range(30)] + [(f"the weather of day {i} was mild and dry", 0) for i in range(30)]
    labelled, seen = spark.createDataFrame(rows, "text string, toxic int"), []
    fetch = type(labelled).toPandas
    monkeypatch.setattr(type(labelled), "toPandas", lambda table: seen.append(table.columns) or fetch(table))
    assert "blorf" in toxicity.train(labelled).insults
    assert seen and not any("text" in columns for columns in seen)


def test_languages_of_a_batch_take_less_memory_than_its_texts():
    model = language_id.LanguageModel(["xx", "yy"], np.ones((2, language_id.BUCKETS), dtype=np.float32), np.array([0.0, 1.0]))
    texts = pa.array(["some words " * 600] * 4000 + [None, "12"])
    tracemalloc.start()
    try:
        found = language_id.likeliest(texts, model).to_pylist()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < texts.nbytes / 2
    assert [row["lang"] for row in found] == ["yy"] * 4000 + ["und"] * 2


def test_packing_encodes_a_word_once_for_all_texts(monkeypatch):
    rng = random.Random(4)
    parts = ["a", "bc", " the", " ", " ", "\n", "\t", "é", "漢", "　", " ", "'s", "12", "!?", "<|endoftext|>"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(3000)] + [None, "", " ", "  "]
    library, encoded, encode = Tokenizer.from_file(TOKENIZER), [], packing.token_ids
    found = packing.encode_texts(pa.array(odd), TOKENIZER)
    assert [ids.tolist() for ids in found] == [library.encode(text or "", add_special_tokens=False).ids for text in odd]
    monkeypatch.setattr(packing, "token_ids", lambda text, file: encoded.append(len(text)) or encode(text, file))
    texts = [prose(rng, 200) for _ in range(5)] * 40
    assert len(list(packing.encode_texts(pa.array(texts), TOKENIZER))) == 200 and sum(encoded) < sum(map(len, texts)) / 5


def test_packing_looks_ahead_only_in_words_with_two_blanks(monkeypatch):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijé漢'7.", k=rng.randint(3, 12))) for _ in range(6000)]
    odd = ["end.\n\nNext", "a\n\n\n\tb", "x　　　y", "z \n w", "line\n", "“quoted”"]
    texts = [" ".join(rng.choices(words, k=400) + rng.sample(odd, 4) + ["last"]) for _ in range(60)]
    lengths, choose = {}, packing.encoder

    class Recorded:
        def __init__(self, pattern):
            self.pattern, self.n_vocab = pattern, choose(TOKENIZER).n_vocab

        def encode_to_numpy(self, text, **options):
            lengths[self.pattern] = lengths.get(self.pattern, 0) + len(text)
            return choose(TOKENIZER, self.pattern).encode_to_numpy(text, **options)

    monkeypatch.setattr(packing, "encoder", lambda file, pattern=packing.SPLIT_PATTERN: Recorded(pattern))
    library = Tokenizer.from_file(TOKENIZER)
    assert [ids.tolist() for ids in packing.encode_texts(pa.array(texts), TOKENIZER)] == [
        library.encode(text, add_special_tokens=False).ids for text in texts]
    assert lengths[packing.SINGLE_BLANKS_PATTERN] > 20 * lengths[packing.SPLIT_PATTERN]


def test_scores_are_the_same_with_few_weights_in_rows(monkeypatch):
    rng = np.random.default_rng(8)
    documents = [(rng.zipf(1.3, rng.integers(1, 80)) % 300).astype("<u2") for _ in range(200)]
    idf, seeds, found = rng.random(300).astype(np.float32), [3, 50, 199], []
    for rows, at_once in ((1 << 22, 1 << 20), (400, 50)):
        monkeypatch.setattr(packing, "WEIGHTS_IN_ROWS", rows)
        monkeypatch.setattr(packing, "SCORES_AT_ONCE", at_once)
        index = packing.Index(documents, idf, 40.0, packing.Settings())
        index.score(seeds)
        found.append((len(index.weights), np.array([index.scored[seed] for seed in seeds])))
    assert found[0][0] > found[1][0] and found[0][1] == pytest.approx(found[1][1], rel=1e-5)
