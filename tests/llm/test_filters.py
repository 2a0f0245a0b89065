"""Decontamination, URL filtering, sharding and toxicity on made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchlab.llm import decontamination, shards, toxicity, url_templates


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("held_by_every_task", [decontamination.BROADCAST_WINDOWS, 0])
def test_benchmark_passages(spark, documents, odd_documents, held_by_every_task, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", held_by_every_task)
    texts = dict(odd_documents)
    long_text = max((t or "" for t in texts.values()), key=len)
    items = [("i1", " ".join(words(long_text)[100:130]).upper()), ("i2", "a"), ("i3", None), ("i4", "..."), ("i2", "a"),
             (None, "b"), ("i5", " ".join(words(long_text)[40:53])), ("i6", "not in any text of the corpus")]
    judged = decontamination.judge(documents, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert len(judged) == len(texts)
    for row in judged:
        own, hit, found = words(texts[row.doc_id]), set(), set()
        for item, text in items:
            asked = words(text)
            width = min(13, len(asked))
            windows = {tuple(asked[i:i + width]) for i in range(len(asked) - width + 1)} if asked else set()
            places = [i for i in range(len(own)) if tuple(own[i:i + width]) in windows]
            hit |= {i + k for i in places for k in range(width)}
            found |= {item} if places and item else set()
        assert (row.n_words, row.hit, row["items"]) == (len(own), sorted(hit), sorted(found))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(own))


def test_passages_are_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = spark.createDataFrame([(1, f"Start, {item.title()}. End"), (2, "clean text"), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    assert dict(decontamination.remove_passages(docs, benchmark).collect()) == {1: "Start. End", 2: "clean text", 3: None}
    assert {row.doc_id for row in decontamination.remove_documents(docs, benchmark).collect()} == {2, 3}
    assert decontamination.remove_documents(docs, benchmark.where("false")).count() == 3


def test_own_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", 77, "x", "y", "z"), (None, "a d", 78, "x", "y", "z")],
                                 "doc_id long, text string, n_words int, `found.in` string, own0 string, alone string")
    benchmark = spark.createDataFrame([("q", "e f")], "item_id string, text string")
    for kept in (decontamination.remove_documents(docs, benchmark), decontamination.remove_passages(docs, benchmark)):
        assert kept.columns == docs.columns and sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)
    judged = decontamination.judge(docs, benchmark)
    assert {(row.doc_id, row.n_words, row["found.in"]) for row in judged.collect()} == {(1, 3, "x"), (None, 2, "x")}


def test_url_rules(spark):
    rules = [url_templates.Rule("net", "/", False), url_templates.Rule("example.net", "/en/", True)]
    urls = {"http://A.example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
            "http://planet/en/": ("planet", "/en/", None, None), "http://example.net": ("example.net", "", None, None),
            "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}
    rows = spark.createDataFrame([(url, "mine") for url in urls] * 2, "url string, host string")
    got = url_templates.filter_urls(rows, rules).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        host, path, rule, verdict = urls[row.url]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert url_templates.filter_urls(rows.where("false"), rules).count() == 0


def test_templates_learn_from_ruled_pages(spark):
    rules = [url_templates.Rule("shop.example", "/ads/", False), url_templates.Rule("shop.example", "/news/", True)]
    urls = [f"http://shop.example/{kind}/{i}/item" for kind in ("ads", "news") for i in range(60)]
    got = url_templates.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert len({row.template for row in got}) < 10
    assert Counter(row.verdict for row in got) == {"block": 60, "allow": 60}


def test_few_labelled_pages_judge_a_template(spark):
    rules = [url_templates.Rule("shop.example", "/ads/1", False), url_templates.Rule("paper.example", "/", True)]
    urls = [f"http://shop.example/ads/{i}" for i in range(100, 400)] + [f"http://paper.example/{i}" for i in range(100)]
    got = url_templates.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert Counter((row.rule, row.verdict) for row in got) == {
        ("shop.example/ads/1", "block"): 100, (None, "block"): 200, ("paper.example/", "allow"): 100}


def test_deep_folders_are_told_apart(spark):
    rules = [url_templates.Rule("shop.example", "/a/b/c/d/ads/1", False), url_templates.Rule("shop.example", "/a/b/c/d/news/1", True)]
    urls = [f"http://shop.example/a/b/c/d/{kind}/{i}" for kind in ("ads", "news") for i in range(100, 300)]
    got = url_templates.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert Counter((row.path.split("/")[5], row.verdict) for row in got) == {("ads", "block"): 200, ("news", "allow"): 200}


def test_long_paths_take_no_more_rounds(spark, monkeypatch):
    written, write = [], url_templates.storage.write_table
    monkeypatch.setattr(url_templates.storage, "write_table", lambda df, path: written.append(path) or write(df, path))
    long = "/".join(f"s{i}" for i in range(500))
    urls = [f"http://a.example/{long}"] * 10 + [f"http://b.example/{long}/{kind}/{i}" for kind in "xy" for i in range(20)]
    got = url_templates.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), []).collect()
    assert {row.template for row in got} == {f"/{long}", f"/{long}/x/*0", f"/{long}/y/*0"}
    assert len(written) <= 5


def test_columns_of_any_name_stay_beside_the_verdict(spark):
    rows = spark.createDataFrame([("http://a.example/b", 77, 78, 79, 80)], "url string, at int, purity int, allowed int, `own.0` int")
    got = url_templates.filter_urls(rows, [url_templates.Rule("example", "/", False)])
    assert got.columns == [*rows.columns, "host", "path", "rule", "template", "verdict"]
    assert tuple(got.first())[1:5] == (77, 78, 79, 80) and got.first().verdict == "block"


def test_titles_share_a_template(spark):
    rules = [url_templates.Rule("shop.example", "/ads/a", False), url_templates.Rule("paper.example", "/", True)]
    titles = [f"{first}{second}-{third}" for first in "ab" for second in "cdefghijkl" for third in "mnopqrstuv"]
    urls = [f"http://{host}.example/ads/{title}" for host in ("shop", "paper") for title in titles]
    got = url_templates.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert Counter((row.host, row.template, row.verdict) for row in got) == {
        ("shop.example", "/ads/*", "block"): 200, ("paper.example", "/ads/*", "allow"): 200}


def test_slots_are_shared_evenly_and_few_rows_move(spark):
    names = [f"s{i}" for i in range(7)]
    table = shards.fill_slots(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = shards.fill_slots(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 6) < 1009 * 0.2
    with pytest.raises(ValueError):
        shards.fill_slots(names, 1000)
    rows = spark.createDataFrame([(i % 500, "x") for i in range(1000)] + [(None, "y")], "doc_id long, shard string")
    placed = shards.place(rows, names, slots=1009).collect()
    assert len(placed) == 1001 and len({(row.doc_id, row.shard) for row in placed}) == 501
    assert all(row.shard == names[table[row.slot]] for row in placed)


@pytest.mark.parametrize("names, slots", [(["a"], 2), (["a", "b", "c"], 3), (["x", "y", "z", "Über"], 101), (list("abcdefg"), 997)])
def test_slots_by_whole_preference_lists(names, slots):
    """Against a version that writes down every shard's order of all slots and searches it from the start at each turn."""
    orders = []
    for name in names:
        offset, step = (zlib.crc32(f"{use} {name}".encode()) for use in ("offset", "step"))
        orders.append([(offset + i * (step % (slots - 1) + 1)) % slots for i in range(slots)])
        assert sorted(orders[-1]) == list(range(slots))
    claimed = {}
    while len(claimed) < slots:
        shard = len(claimed) % len(names)
        claimed[next(slot for slot in orders[shard] if slot not in claimed)] = shard
    assert shards.fill_slots(names, slots) == [claimed[slot] for slot in range(slots)]


def test_toxicity_is_learned_from_toxic_and_unlabelled_texts(spark):
    # made-up texts, of which every fourth holds a made-up insult
    draw = random.Random(3)
    plain = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(300)]
    texts = []
    for i in range(1600):
        own = draw.choices(plain, k=30)
        texts.append((i, " ".join(own[:15] + [draw.choice(["ZORK", "blarg", "blargs"])] * (i % 4 == 0) + own[15:])))
    docs = spark.createDataFrame(texts + [(None, None), (5000, "")], "doc_id long, text string").withColumn("score", F.lit("mine"))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 800)] + [(3, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.fit(docs.where("doc_id < 1200"), labels)).collect()
    held_out = [row for row in found if row.doc_id is not None and 1200 <= row.doc_id < 1600]
    assert sum((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in held_out) >= 0.97 * len(held_out)
    assert all(0 <= row.score < 0.5 for row in found if not row.text)
    unlearned = toxicity.score(docs, toxicity.fit(docs, labels.where("false")))
    assert unlearned.where("score >= 0.5").count() == 0
    assert toxicity.score(docs.where("false"), toxicity.fit(docs.where("false"), labels)).count() == 0
