"""Removal of shared passages, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from kinetiq.llm import repeated_passages
from kinetiq.llm.repeated_passages import repeated_intervals, repeats_digest

RNG = np.random.default_rng(3)


def letters(n: int, kinds: str = "abcdefghij ") -> str:
    return "".join(RNG.choice(list(kinds), n))


def by_hand(rows: list[tuple], length: int) -> list[tuple]:
    first, found = {}, []
    data = [(-(2**63) if i is None else i, i, (text or "").encode()) for i, text, *_ in rows]
    for doc, _, text in data:
        for a in range(len(text) - length + 1):
            string = text[a : a + length]
            first[string] = min(first.get(string, doc), doc)
    for doc, given, text in data:
        gone = np.zeros(len(text) + 2, bool)
        for a in range(len(text) - length + 1):
            if first[text[a : a + length]] < doc:
                gone[a + 1 : a + 1 + length] = True
        kept = bytes(b for b, out in zip(text, gone[1:-1], strict=True) if not out)
        found.append((given, len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("length", [50, 12, 7])
def test_removal_matches_plain_python(spark, length):
    passage, other = letters(160), letters(70) + "é東京🙂" * 9
    rows = [
        (5, passage), (3, letters(80) + passage + letters(30)), (9, passage[:90] + letters(20) + passage[40:]), (None, other), (2, None), (1, ""),
        (4, passage[20:69]), (6, "-" * 300), (7, letters(40) + "-" * 120), (8, "ab" * 90), (10, "ab" * 60 + other), (11, passage), (11, other), (11, other),
        (12, (passage[:55] + "\n") * 5), (0, letters(500, "ab")), (13, letters(500, "ab")), (14, other[1:]), (15, other[:-1] + passage[1:]),
    ]
    docs = spark.createDataFrame([(i, text, 1, b"") for i, text in rows], "doc_id long, text string, bucket int, texts binary").repartition(4)
    assert sorted(map(tuple, repeats_digest(docs, length).collect()), key=str) == by_hand(rows, length)


def test_odd_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, repeats_digest(docs).collect()), key=str) == by_hand(rows, 50)


def test_empty_table(spark):
    assert repeats_digest(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_intervals_hold_equal_strings_only():
    texts = [letters(60, "ab").encode() for _ in range(12)]
    text, offset, interval = repeated_intervals(texts, [i // 4 for i in range(12)], 10)
    strings = [texts[t][o : o + 10] for t, o in zip(text.tolist(), offset.tolist(), strict=True)]
    assert len(strings) == 12 * 51
    assert len(set(zip(strings, interval.tolist(), strict=True))) == len(set(strings)) == len(set(interval.tolist()))


def test_groups_are_merged_in_parts(monkeypatch):
    monkeypatch.setattr(repeated_passages, "MERGED_BYTES", 200)
    texts = [letters(30, "ab").encode() for _ in range(40)]
    group = np.arange(40) % 9
    text, offset, interval = repeated_passages._in_parts(texts, [i // 10 for i in range(40)], group, 6)
    strings = [(int(group[t]), texts[t][o : o + 6]) for t, o in zip(text.tolist(), offset.tolist(), strict=True)]
    assert len(set(zip(text.tolist(), offset.tolist(), strict=True))) == 40 * 25
    assert (np.diff(interval) >= 0).all()
    by_interval = {}
    for (_, string), i in zip(strings, interval.tolist(), strict=True):
        assert by_interval.setdefault(i, string) == string
    assert all(len({i for s, i in zip(strings, interval.tolist(), strict=True) if s == one}) == 1 for one in set(strings))


def test_only_strings_that_come_again_are_merged():
    shared, alone = letters(70).encode(), [letters(300).encode() for _ in range(4)]
    texts = [alone[0] + shared, shared + alone[1], alone[2], alone[3] + shared, alone[2]]
    text, offset, runs = repeated_passages._shared_runs(texts, np.array([1, 1, 1, 2, 3]), 50)
    assert [(t, o, run) for t, o, run in zip(text.tolist(), offset.tolist(), runs, strict=True)] == [(0, 300, shared), (1, 0, shared)]
