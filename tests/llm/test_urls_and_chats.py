"""Url rules on urls of any length, and chats that stay whole. All urls and chats are made up for the tests."""

from __future__ import annotations

import hashlib
import subprocess
import sys

import numpy as np

from kinetiq.llm.chat_format import chat_turns
from kinetiq.llm.url_rules import mined_rules, url_parts, url_tokens, url_verdicts


def labelled(spark, urls, blocked):
    host, path = url_parts()
    rows = spark.createDataFrame(list(zip(urls, blocked, strict=True)), "url string, blocked boolean")
    return rows.select("url", "blocked", host.alias("host"), path.alias("path")).withColumn("tokens", url_tokens())


def test_long_urls_end_in_seconds(spark):
    long = "http://site.example/" + "-".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    rows = labelled(spark, [long] * 30 + ["http://other.example/"] * 30, [True] * 30 + [False] * 30)
    rules = mined_rules(rows).collect()
    assert rules and all(len(r["tokens"]) == 1 and r["confidence"] == 1 for r in rules)
    assert mined_rules(labelled(spark, [long] * 9, [True] * 9)).count() == 0  # too few to learn from


def test_words_of_a_url_count_however_many_speak_louder(spark):
    louder = "-".join(f"word{chr(97 + i)}" for i in range(12))
    kinds = [(f"{louder}-left-right", True, 20), (louder, False, 5), ("left", False, 15), ("right", False, 15)]
    urls, blocked = zip(*((f"://{path}", bad) for path, bad, n in kinds for _ in range(n)), strict=True)
    rules = {tuple(r["tokens"]): r["confidence"] for r in mined_rules(labelled(spark, urls, blocked)).collect()}
    assert rules["left", "right"] == 1
    assert set(map(len, rules)) == {2}  # what holds a sure pair says nothing new


def test_mined_rules_hold_on_urls_held_back(spark):
    rng = np.random.default_rng(4)
    topics = ["pets", "casino", "news", "bets", "garden", "films"]
    urls = [f"http://{rng.choice(topics)}.example/{rng.choice(topics)}/{rng.integers(1e6)}" for _ in range(1200)]
    truth = ["casino" in url or "bets" in url for url in urls]
    mined = mined_rules(labelled(spark, urls[:800], truth[:800]))
    held = spark.createDataFrame([(i, url) for i, url in enumerate(urls[800:])], "page_id long, url string")
    found = {r["page_id"]: r["verdict"] == "block" for r in url_verdicts(held, [], mined).collect()}
    assert np.mean([found[i] == truth[800 + i] for i in range(400)]) > 0.97


LONG_CHAT = """
from pyspark.sql import SparkSession, functions as F
from kinetiq.llm.chat_format import chat_digest

spark = SparkSession.builder.master("local[2]").config("spark.driver.memory", "4g").config("spark.ui.enabled", "false").getOrCreate()
rows = spark.createDataFrame([(1, 0, "human", "hi"), (1, 1, "gpt", "x")], "conv_id long, turn int, role string, text string")
found = chat_digest(rows.withColumn("text", F.when(F.col("turn") == 1, F.expr("repeat('x', 25000000)")).otherwise(F.col("text")))).first()
print(found["n_turns"], found["turns_sha256"])
"""


def test_very_long_texts_and_given_roles_stay():
    # in a process of its own, as such a text takes more memory than other tests leave
    found = subprocess.run([sys.executable, "-c", LONG_CHAT], capture_output=True, text=True, check=True).stdout.split()[-2:]
    text = "human\nhi\ngpt\n" + "x" * 25_000_000 + "\n"
    assert found == ["2", hashlib.sha256(text.encode()).hexdigest()]


def test_speakers_get_their_usual_names(spark):
    record = '{"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}'
    turns = spark.createDataFrame([(record,)], "record string").select(chat_turns("record")).first()[0]
    assert [tuple(t) for t in turns] == [("user", "a"), ("assistant", "b")]
