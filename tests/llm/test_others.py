"""Operators on vectors, urls and chats. Chat turns and urls are made up for the tests."""

from __future__ import annotations

import json

import numpy as np

from kinetiq.llm.chat_format import chat_turns, conversation_records, formatted_chats, parsed_chats
from kinetiq.llm.nearest import best_matches, whole_vectors
from kinetiq.llm.url_rules import mined_rules, url_parts, url_tokens, url_verdicts


def test_best_matches_equal_a_full_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 340)]  # many equal vectors
    odd = [(900, None), (None, [1.0] * 6), (901, [float("nan")] * 6), (902, [None] * 6), (903, [])]
    table = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = best_matches(table, "vec_id % 20 = 0", 5, pivots=16, block_rows=30).collect()
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows}
    wanted = []
    for q in range(0, 340, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        wanted += [(q, n, i, -score) for n, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == wanted
    assert best_matches(table.limit(0), "true").count() == 0


def test_urls_follow_given_then_mined_rules(spark):
    urls = ["http://a.NET/x", "http://b.example.net/en/1", "http://example.net", None, "no url", "https://cheap-loans.org/a?b", "https://good.org/a#b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    host, path = url_parts()
    seen = spark.createDataFrame([(f"http://{'cheap-loans' if i % 5 == 0 else 'good'}{i}.org/a",) for i in range(50)], "url string")
    labelled = seen.select(host.alias("host"), path.alias("path")).select(url_tokens().alias("tokens"), host_is_cheap().alias("blocked"))
    found = {r.page_id: r for r in url_verdicts(pages, [("net/", "block"), ("example.net/en/", "allow")], mined_rules(labelled)).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(7)] == [
        ("a.net", "/x", "net/", "block"),
        ("b.example.net", "/en/1", "example.net/en/", "allow"),
        ("example.net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("cheap-loans.org", "/a", None, "block"),
        ("good.org", "/a", None, "allow"),
    ]


def host_is_cheap():
    from pyspark.sql import functions as F

    return F.col("host").contains("cheap")


def test_chats_of_all_layouts_come_back(spark):
    tricky = "<|user|> \\p \\\\ | <|end|>\n<"
    records = [
        {"messages": [{"role": "user", "content": tricky}, {"role": "assistant", "content": tricky}], "id": 1},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "ho"}]},
        {"instruction": "do", "input": "", "output": "done"},
        {"prompt": "p", "response": "r"},
        {"other": 1},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(5, None), (6, "{broken")]
    table = spark.createDataFrame(rows, "id long, record string")
    found = {r.id: r for r in parsed_chats(formatted_chats(table)).collect()}
    assert [[tuple(t) for t in found[i].turns] for i in range(4)] == [
        [("user", tricky), ("assistant", tricky)], [("user", "hi"), ("assistant", "ho")], [("user", "do"), ("assistant", "done")], [("user", "p"), ("assistant", "r")],
    ]
    assert [found[i].loss_text for i in range(4)] == [tricky, "ho", "done", "r"]
    assert [found[i].formatted for i in (4, 5, 6)] == [None] * 3
    learned, at = "", 0
    for run in found[0].loss_runs:  # the mask as a trainer applies it
        at += run.skip
        learned += found[0].formatted[at : at + run.take]
        at += run.take
    assert learned == tricky.replace("\\", "\\\\").replace("|", "\\p")
    assert table.select(chat_turns("record").alias("t")).where("t is null").count() == 3


def test_conversation_rows_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "assistant", None), (1, 1, "user", "a"), (1, 1, "user", "a"), (2, None, None, "x")], "conv_id long, turn long, role string, text string")
    found = {r.conv_id: json.loads(r.record)["messages"] for r in conversation_records(rows).collect()}
    assert found == {1: [{"role": "user", "content": "a"}] * 2 + [{"role": "assistant", "content": ""}], 2: [{"role": "", "content": "x"}]}
