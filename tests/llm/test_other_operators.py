"""URL rules, chat layouts and embeddings, on rows made up for the tests."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from optlake.llm import chat_format, embedding_dedup, queries, url_filter
from optlake.llm.url_filter import ALLOW, BLOCK, Rule


def test_longest_rule_wins_and_trees_judge_the_rest(spark):
    rules = [Rule("net", "/", ALLOW), Rule("shop.net", "/x", BLOCK), Rule("bad.com", "/", BLOCK)]
    cases = [("http://SHOP.net/x1?y", "shop.net", "/x1", "shop.net/x", BLOCK), ("https://a.shop.net/y#/x", "a.shop.net", "/y", "net/", ALLOW),
             ("ftp://notshop.net/x", "notshop.net", "/x", "net/", ALLOW), ("http://net", "net", "", None, None), (None, "", "", None, None),
             ("no scheme", "", "", None, None), ("://bad.com/", "bad.com", "/", "bad.com/", BLOCK), ("http://Ä.com?/", "Ä.com", "", None, None)]
    more = [(f"http://w{i}.net/en/{i}", None) for i in range(60)] + [(f"http://bad.com/p?a={i}&b=1&c=2", None) for i in range(60)]
    pages = spark.createDataFrame([(i, row[0], "clash") for i, row in enumerate(cases + more)], "page_id long, url string, host string")
    found = {row.page_id: row for row in url_filter.judge_urls(pages, rules).collect()}
    assert len(found) == len(cases) + 120
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in (ALLOW, BLOCK)
    fresh = spark.createDataFrame([(1, "http://other.org/p?a=5&b=1&c=2"), (2, "http://w9.org/en/7")], "page_id long, url string")
    both = url_filter.judge_urls(fresh.union(pages.select("page_id", "url").where("page_id >= 8")), rules)
    assert {row.page_id: row.verdict for row in both.where("page_id < 3").collect()} == {1: BLOCK, 2: ALLOW}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_every_page_gets_its_rules_verdict(spark, tmp_path):
    cases = [("http://a.org/x", "org/", ALLOW), ("http://example.org/es/x", "example.org/es/", BLOCK), ("http://w.example.org/en/12", "example.org/en/1", BLOCK),
             ("http://example.org/en/2", "org/", ALLOW), ("http://b.com/fr/", "com/fr/", ALLOW), ("http://b.com/de/1", "com/de/", BLOCK)]
    spark.createDataFrame([(i, url) for i, (url, _, _) in enumerate(cases)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.filter_urls(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [(row.rule, row.verdict) for row in found] == [(rule, verdict) for _, rule, verdict in cases]


def test_suffixes_are_counted_over_all_labelled_urls(spark):
    rows = [(f"https://a{i}.{'net' if i % 20 == 0 else 'org'}/{'x' if i % 2 else 'y'}", f"a{i}.{'net' if i % 20 == 0 else 'org'}",
             "/x" if i % 2 else "/y", "rule", BLOCK if i % 2 else ALLOW) for i in range(1000)]
    judged = spark.createDataFrame(rows, "url string, host string, path string, rule string, verdict string")
    model = url_filter.train(judged, url_filter.Training(max_urls=200, trees=1))
    assert model.suffixes == {"net": 0.0, "org": 500 / 950}


def test_layouts_become_the_same_turns(spark):
    records = ['{"messages":[{"role":"user","content":"q <s>"},{"role":"assistant","content":"a"}]}',
               '{"conversations":[{"from":"human","value":"q <s>"},{"from":"gpt","value":"a"}]}', '{"prompt":"q <s>","response":"a"}',
               '{"instruction":"q","input":"<s>","output":"a"}', '{"other":1}', None, '{"messages":[]}']
    table = spark.createDataFrame(list(enumerate(records)), "id long, json string").select("id", F.try_parse_json("json").alias("record"), F.lit("clash").alias("formatted"))
    rows = chat_format.format_turns(table, "record").orderBy("id", "turn_index").collect()
    texts = {i: "".join(row.formatted or "" for row in rows if row.id == i) for i in range(7)}
    assert texts[0] == texts[1] == texts[2] == "<|turn|>user\nq <\\s><|end|>\n<|turn|>assistant\na<|end|>\n"
    assert texts[3] == texts[0].replace("q <", "q\n\n<") and texts[4] == texts[5] == texts[6] == ""


def test_control_strings_survive_the_round_trip(spark):
    odd = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\n", "\\", "<\\", "[n\\n", "", None, "\n", "<", "x" * 100_000]
    rows = [(1, i, "assistant" if i % 2 else "us<er\n[", text) for i, text in enumerate(odd)] + [(2, 0, None, "a"), (2, 0, None, "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    records = table.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    segments = chat_format.format_turns(records, "record")
    assert segments.where(F.length(F.regexp_replace("formatted", r"<\|(turn|end)\|>", "")) != F.length("formatted") - 15).count() == 0
    found = {row.conv_id: row for row in chat_format.digest_conversations(segments, "conv_id", ["turn"]).collect()}
    said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows[:-2])
    learned = "".join(text or "" for _, _, role, text in rows if role == "assistant")
    assert (found[1].n_turns, found[1].turns_sha256) == (10, hashlib.sha256(said.encode()).hexdigest())
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert (found[2].n_turns, found[2].loss_chars) == (2, 0)


def test_larger_labels_take_more_bits_and_miss_no_more_pairs():
    settings = embedding_dedup.Settings()
    shared = 1 - np.arccos(0.98) / np.pi
    for vectors in (0, 1000, 10 ** 6, 10 ** 9, 10 ** 12):
        tables, bits = settings.hashes(vectors)
        assert 2 ** bits >= vectors and (1 - shared ** bits) ** tables <= settings.missed


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((12, 16))
    vectors = [v + rng.standard_normal(16) * 0.08 * (i % 3) for v in base for i in range(9)]
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(200 + i, rows[3][1], 1) for i in range(5)] + [(300, [2 * x for x in rows[3][1]], 1), (301, rows[3][1], None)]
    rows += [(302, None, 1), (303, [0.0] * 16, 1), (304, [float("nan")] * 16, 1), (305, [], 1), (306, [1.0, None], 1), (307, [float("inf")], 1), (308, [1.0], 1)]
    wanted = {i: [0, i] for i, _, _ in rows}
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 301]
    near = {i: [j for j, w, other in usable if j != i and label == other and v @ w >= 0.98] for i, v, label in usable}
    for start in sorted(near):
        reached, todo = {start}, [start]
        while todo:
            fresh = set(near[todo.pop()]) - reached
            reached |= fresh
            todo += fresh
        wanted[start] = [len(near[start]), min(reached)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for block, bits in ((1024, 16), (4, 16), (1024, 40)):
        found = embedding_dedup.link_near_vectors(table, settings=embedding_dedup.Settings(block=block, least_bits=bits)).collect()
        assert {row.vec_id: [row.n_links, row.component_id] for row in found} == wanted
        assert all(row.kept == (row.vec_id == row.component_id) for row in found)
    assert embedding_dedup.link_near_vectors(table.limit(0)).count() == 0
