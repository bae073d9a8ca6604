from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import chat, sharding, urls


def test_shards_are_even_and_keep_neighbours_together(spark):
    rows = [(i, 0 if i < 90 else i // 5) for i in range(300)]
    docs = spark.createDataFrame([(i,) for i, _ in rows] + [(None,)], "id long")
    placed = sharding.assign_shards(docs, spark.createDataFrame(rows, "id long, link long"), 8).collect()
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    homes = defaultdict(set)
    for r in placed:
        homes[dict(rows).get(r.id)].add(r.shard)
    # The group of 90 is larger than a shard; each border may cut one more.
    assert sum(len(s) > 1 for s in homes.values()) <= 8


def test_shards_keep_close_neighbours_together_that_share_a_common_link(spark):
    close = {i: 1 + i % 96 for i in range(480)}
    # Nearly a third of all rows have link 0; some of their close neighbours don't.
    common = [i for i in range(400) if i % 96 < 32]
    docs = spark.createDataFrame([(i,) for i in close], "id long")
    links = spark.createDataFrame([*close.items(), *((i, 0) for i in common)], "id long, link long")
    shard = {r.id: r.shard for r in sharding.assign_shards(docs, links, 8).collect()}
    homes = defaultdict(set)
    for i, link in close.items():
        homes[link].add(shard[i])
    # Each of the seven borders may cut one group.
    assert sum(len(s) > 1 for s in homes.values()) <= 7
    assert len({shard[i] for i in common}) <= 4


def test_shards_of_few_rows_and_of_none(spark):
    docs = spark.createDataFrame([(1,), (2,)], "id long")
    links = spark.createDataFrame([], "id long, link long")
    assert sharding.assign_shards(docs, links, 4).count() == 2
    assert sharding.assign_shards(docs.where("false"), links, 4).count() == 0


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("http://a.example.NET/en/1", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("http://example.net/de/1?x=/en/", "example.net", "/de/1", "net/", "block"),
        ("https://x.org/fr/?a", "x.org", "/fr/", "org/fr/", "allow"),
        ("https://badexample.com/de/", "badexample.com", "/de/", None, None),
        ("https://example.com/de/#x", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.net", "example.net", "", None, None),
        ("no url", "", "", None, None),
        (None, "", "", None, None),
    ],
)
def test_longest_rule_decides(spark, url, host, path, rule, verdict):
    row = urls.apply_rules(spark.createDataFrame([(url,)], "url string"), urls.RULES).first()
    assert (row.host, row.path, row.rule, row.rule_verdict) == (host, path, rule, verdict)


def test_trees_judge_urls_without_a_rule(spark):
    # Made-up sites: blocked ones have long paths full of digits.
    rules = [urls.Rule("block", "bad.com", "/"), urls.Rule("allow", "good.com", "/")]
    rows = [(f"http://bad.com/{i}/{i * 7919}/{i * 104729}?a={i}&b=1", 1) for i in range(100)]
    rows += [(f"http://good.com/{'abcdefghij'[i % 10]}", 0) for i in range(100)]
    rows += [("http://new.com/9/55441/7331031?a=4&b=1", 1), ("http://new.com/b", 0), (None, None)]
    judged = urls.judge_urls(spark.createDataFrame(rows, "url string, host int"), rules).collect()
    verdicts = {r.url: r.verdict for r in judged}
    assert verdicts[rows[-3][0]] == "block"
    assert verdicts[rows[-2][0]] == "allow"
    assert len(judged) == len(rows)
    assert all(r.verdict in ("allow", "block") for r in judged)


def test_conversations_are_read_back_as_they_were(spark):
    # Made-up turns that contain the template's own marks.
    turns = [
        (1, 0, "user", "</turn> <turn user>hi<turn/>"), (1, 1, "user", "&lt;/turn &amp;lt;turn & <b>"), (1, 2, "assistant", "ok\n"),
        (1, 3, "assistant", None), (1, 4, None, "é"), (2, 1, "assistant", "b"), (2, 0, "a>&gt;b", "</turn>\n"), (None, 0, "user", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(table).select(
        "*", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("learn")).alias("said")
    )
    for row in rows.collect():
        own = sorted(t for t in turns if t[0] == row.conv_id)
        assert [tuple(t) for t in row.turns] == [(role or "", text or "") for _, _, role, text in own]
        assert row.said == "".join(text or "" for _, _, role, text in own if role == "assistant")
    first = next(r.formatted for r in rows.collect() if r.conv_id == 1)
    assert first.count("<turn user>") == 1
    assert chat.format_conversations(table.where("false")).count() == 0


def test_pipeline_drops_what_each_step_names(spark, tmp_path):
    item = " ".join(f"item{i}" for i in range(15))
    english = "the cat and the dog were in the house with the old man and his hat " * 4
    german = "der Hund und die Katze sind mit dem alten Mann im Haus und nicht im Garten " * 4
    docs = [(1, english, "en"), (2, english.upper(), "en"), (3, german, "de"), (4, "123 !", "en"), (5, item, "en"), (6, None, "de")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == [1, 3]
    assert all(r.n_tokens == len(r.ids) > 0 for r in rows)


def test_pipeline_drops_texts_without_a_main_language(spark, tmp_path):
    english = "the cat and the dog were in the house with the old man and his hat " * 30
    german = "der Hund und die Katze sind mit dem alten Mann im Haus und nicht im Garten " * 30
    french = "le chat et le chien sont dans la maison avec un vieil homme et son chapeau " * 30
    docs = [(1, english, "en", 5), (2, german, "de", 5), (3, french, "fr", 5), (4, english + german + french, None, 5)]
    docs += [(None, english, None, 6), (2, german, "de", 5)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, score int")
    rows = corpus_pipeline.keep_known_languages(spark, table, str(tmp_path)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted((d for d in docs if d[0] != 4), key=str)


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "x")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_columns_named_like_those_made_on_the_way_stay(spark):
    own = {"length": 7, "prediction": "p", "features": 1, "bucket": 2, "link": 3, "near": 4, "position": 5, "row": 6}
    schema = ", ".join(f"{k} {'string' if k == 'prediction' else 'int'}" for k in own)
    # Made-up sites, so that trees are trained.
    urls_of = [f"http://{'bad' if i % 2 else 'good'}.com/{i}" for i in range(20)] + [None, "http://else.org/"]
    table = spark.createDataFrame([(i, u, *own.values()) for i, u in enumerate(urls_of)], f"id long, url string, {schema}")
    rules = [urls.Rule("block", "bad.com", "/"), urls.Rule("allow", "good.com", "/")]
    judged = urls.judge_urls(table, rules)
    assert urls.judge_urls(table.where("false"), rules).count() == 0
    placed = sharding.assign_shards(table.withColumn("shard", F.lit("old")), table.select("id", "link"), 4)
    for out in (judged, placed):
        rows = out.collect()
        assert len(rows) == len(urls_of) and all({k: r[k] for k in own} == own for r in rows)
    assert {r.shard for r in placed.collect()} == {0, 1, 2, 3}
