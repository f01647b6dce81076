"""Links between the tokens of two tokenizers, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kinetiq.llm import token_alignment
from kinetiq.llm.token_alignment import aligned_tokens, common_cuts, linked_pairs
from kinetiq.llm.token_files import byte_characters

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "a", "  two  blanks  ", "The tokenizers disagree about uncommonwordslikethis.", "The tokenizers disagree",
    "naïve Straße 東京都 🙂🙂 Привет", "line\nbreaks \n\n and\ttabs ", "<|endoftext|> <s> </s> <unk>", "▁ is a blank to one of them",
    "don't we'll 12345 $$$", "zero\0byte", "The " * 700, "x" * 3000,
]


def by_hand(texts: list[str | None]) -> list[tuple]:
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    byte = {c: i for i, c in enumerate(byte_characters())}
    found, in_docs = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(byte[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_model.id_to_piece(i)]]
        groups = []
        if text and b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
            cuts = {0} | set(np.cumsum([*map(len, a_bytes)]).tolist()) & set(np.cumsum([*map(len, b_bytes)]).tolist())
            sides = []
            for ids, parts in ((a, a_bytes), (b, b_bytes)):
                at, side = 0, defaultdict(list)
                for i, part in zip(ids, parts, strict=True):
                    side[max(c for c in cuts if c <= at)].append(i)
                    at += len(part)
                sides.append(side)
            groups = [(sides[0][c], sides[1][c]) for c in sorted(sides[0])]
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        in_docs.update(links.keys())
        found.append((groups, links))
    highest = Counter()
    for (x, _), n in in_docs.items():
        highest[x] = max(highest[x], n)
    rows = []
    for i, (groups, links) in enumerate(found):
        text = ";".join(f"{','.join(map(str, xs))}|{','.join(map(str, ys))}" for xs, ys in groups)
        rows.append((
            i, sum(len(xs) for xs, _ in groups), sum(len(ys) for _, ys in groups), len(groups), links.total(),
            sum(n for pair, n in links.items() if in_docs[pair] == highest[pair[0]]), sum(n * in_docs[pair] for pair, n in links.items()),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


def test_alignment_matches_plain_python(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    assert sorted(map(tuple, aligned_tokens(docs, *FILES).collect())) == by_hand(TEXTS)


def test_small_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "GROUP_CHARS", 40)  # for this process; the functions are sent with it
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    assert sorted(map(tuple, aligned_tokens(docs, *FILES).collect())) == by_hand(TEXTS)


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert aligned_tokens(empty, *FILES).collect() == []
    twice = spark.createDataFrame([(None, "same text"), (None, "same text")], empty.schema)
    assert {(r["doc_id"], r["n_links"], r["count_sum"]) for r in aligned_tokens(twice, *FILES).collect()} == {(None, 2, 4)}


def test_large_groups_count_equal_ids():
    a, b = np.array([5] * 90 + [6]), np.array([1] * 60 + [2] * 40)
    _, pairs, times = linked_pairs(a, b, np.array([0, 91]), np.array([0, 100]), 10)
    assert dict(zip(pairs.tolist(), times.tolist(), strict=True)) == {51: 5400, 52: 3600, 61: 60, 62: 40}


def test_cuts_of_long_texts():
    rng = np.random.default_rng(2)
    a, b = (np.sort(rng.choice(np.arange(1, 9000), 2500, replace=False)) for _ in range(2))
    a, b = np.append(a, 9000), np.append(b, 9000)
    at_a, at_b = common_cuts(a, b, np.array([0]))
    assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_byte_characters_are_those_of_the_tokenizer():
    for text in ("~ \n\t", "ÿñ­¡", "é東🙂\x7f\x00"):
        pieces = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(text)
        assert pieces[0][0] == "".join(byte_characters()[b] for b in text.encode())
