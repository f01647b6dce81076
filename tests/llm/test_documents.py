"""Operators on documents, against plain Python on small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinetiq.llm.components import connected_components
from kinetiq.llm.decontamination import contamination, without_contaminated, without_matched_spans
from kinetiq.llm.line_dedup import LineRuns, common_lines_digest
from kinetiq.llm.mixing import branch_budgets, mixed_sources
from kinetiq.llm.near_duplicates import near_duplicates, without_near_duplicates
from kinetiq.llm.queries import mixed_documents, repeated_documents, shared_lines
from kinetiq.llm.site_quality import site_quality
from kinetiq.llm.storage import shared_folder
from kinetiq.llm.token_files import encoded_digest, pack, unpack
from kinetiq.llm.toxicity import WordRestorer, character_counts, common_words, held_out, toxicity, without_toxic

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
RNG = np.random.default_rng(5)
WORDS = [f"w{i}" for i in range(400)]


def words(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", None) for i, t in enumerate(texts)], DOCS)


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    base = [words(60) for _ in range(6)]
    texts = [None, "", " \n ", "one two", "ONE\ttwo", "one two three"]
    for text in base:
        for edits in (0, 0, 1, 2, 3, 4, 6):
            parts = text.split()
            for at in RNG.choice(len(parts), edits, replace=False):
                parts[at] = "changed"
            texts.append(" ".join(parts))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates(docs(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))
    }
    kept = without_near_duplicates(docs(spark, texts))
    assert kept.columns == docs(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_decontamination_finds_windows_and_short_items(spark):
    item, short = words(20), "tiny benchmark item"
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id long, text string")
    part = " ".join(item.split()[3:17]).upper()
    texts = [None, "", f"{words(5)}, {part}! {words(4)}", " ".join(item.split()[:12]), f"a tiny, benchmark item {words(100)}"]
    found = {r.doc_id: r for r in contamination(docs(spark, texts), items).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].items, found[i].contaminated) for i in range(5)] == [
        (0, 0, [], False), (0, 0, [], False), (23, 14, ["1"], True), (12, 0, [], False), (104, 3, ["2"], False),
    ]
    split = {r.doc_id: r for r in contamination(docs(spark, texts), items, block_words=5).collect()}
    assert {i: (r.n_hit, r.items, r.spans) for i, r in split.items()} == {i: (r.n_hit, r.items, r.spans) for i, r in found.items()}
    assert {r.doc_id for r in without_contaminated(docs(spark, texts), items).collect()} == {0, 1, 3, 4}
    cut = {r.doc_id: r.text for r in without_matched_spans(docs(spark, texts), items).collect()}
    assert part not in cut[2] and cut[2].startswith(texts[2][:10]) and cut[0] is None and cut[4] == texts[4]


def test_decontamination_keeps_rows_apart_with_many_items(spark):
    items = spark.createDataFrame([(1, "first short item"), (2, "second short item")], "item_id long, text string")
    texts = ["first short item", "a second short item", "nothing of these", "first short item"]
    table = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])], "doc_id long, text string")
    whole, split = (
        sorted((r.doc_id or 0, r.n_words, r.n_hit, r.items) for r in contamination(table, items, block_words=n).collect()) for n in (100, 3)
    )
    assert whole == split == [(0, 3, 3, ["1"]), (0, 4, 3, ["2"]), (7, 3, 0, []), (7, 3, 3, ["1"])]


@pytest.mark.parametrize("top", [1, 2, 50_000, 2**40, 2**64 - 1])
def test_packed_ids_come_back(top):
    for n in (0, 1, 2, 7, 1000):
        ids = RNG.integers(0, top, n, np.uint64, endpoint=True)
        assert (unpack(*pack(ids)) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [None, "", "a  b\n  c \n", "don't stop", "日本 é\t x", words(3000)]
    found = {r.doc_id: r for r in encoded_digest(docs(spark, texts), shared_folder(spark, "test"), file).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_common_lines_go_from_every_document(spark):
    texts = [f"own {i}\n  Shared LINE \n\n" for i in range(10)] + ["own 1\nshared line", None, "", "shared\nline"]
    found = {r.doc_id: r for r in common_lines_digest([docs(spark, texts).where(f"doc_id % 5 = {i}") for i in range(5)]).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip().lower() != "shared line"]
        assert (found[i].n_lines, found[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert found[i].kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()


def test_line_runs_are_compacted_and_tell_new_lines(spark):
    runs = LineRuns(spark, fanout=2)
    for i in range(5):
        runs.add(docs(spark, [f"line {i}", "again"]))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert sorted(r.n for r in runs.counts().collect()) == [1, 1, 1, 1, 1, 5]
    kept = spark.read.parquet(*(path for level in runs.levels for path in level))
    assert kept.count() == kept.select("h1", "h2").distinct().count() == 6  # known keys make no new run
    assert [(r.doc_id, r.line) for r in runs.unseen_lines(docs(spark, ["line 1\nnew", "again"])).select("doc_id", "line").collect()] == [(0, 1)]


def test_toxicity_learns_words_and_sees_through_disguise(spark):
    insult = ["numskull", "dimwit", "blockhead"]  # made-up labels for made-up texts
    texts = [f"{words(30)} {insult[i % 3] if i % 4 == 0 else 'friend'} {words(5)}" for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    texts += ["you d1mw1t", "you d i m w i t", "you diiimwiiit", "you friend", "", None]
    scores = {r.doc_id: r.score for r in toxicity(docs(spark, texts), labels.where(~held_out())).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(240))
    assert [scores[i] >= 0.7 for i in range(240, 246)] == [True, True, True, False, False, False]
    assert without_toxic(docs(spark, texts), labels).count() == 240 - 60 + 3
    assert toxicity(docs(spark, texts[:3]), labels.limit(0)).where("score < 0.5").count() == 3
    assert WordRestorer(character_counts(docs(spark, []))).restore("b4d")


def test_words_in_long_strings_are_read(spark):
    restorer = WordRestorer(character_counts(docs(spark, ["the dimwit and the numskull met a blockhead"] * 9)))
    # made-up insults, disguised and joined
    assert {"numskull", "dimwit", "blockhead"} <= restorer.words("numskull,d1mw1t,blockhead,numskull")
    assert {"dimwit", "numskull"} <= restorer.words("dimwit...numskull")
    assert {"你是笨蛋", "滚", "笨蛋"} <= restorer.words("你是笨蛋，滚，笨蛋，你是笨蛋，你是笨蛋，你是笨蛋，你是笨蛋")
    assert restorer.words(f"d{'i' * 40}mwit") == restorer.words(f"d{'i' * 40}mwit!") == {"dimwit"}


def test_gaps_between_single_letters_may_part_words(spark):
    table = docs(spark, ["you are a friend and not a dimwit"] * 9)  # made-up insults
    restorer = WordRestorer(character_counts(table), common_words(table))
    for text in ("a d i m w i t", "y o u a r e a d i m w i t", "a-d-1-m-w-1-t", "d i m w i t d i i i i i m w i t"):
        assert "dimwit" in restorer.words(text)
    assert restorer.restore_spaced("youareadimwit") == ["you", "are", "a", "dimwit"]


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("web", "en", 100), ("web", "de", 900), ("books", "en", 1000)], "domain string, lang string, tokens long")
    weights = {"domain": {"web": 1, "books": 1}, "lang": {"en": 1, "de": 1}}
    found = {(r.domain, r.lang): r.budget for r in branch_budgets(leaves, ["domain", "lang"], weights, 1000, 1).collect()}
    assert found == pytest.approx({("web", "en"): 100, ("web", "de"): 400, ("books", "en"): 500})
    found = {(r.domain, r.lang): r.budget for r in branch_budgets(leaves, ["domain", "lang"], weights, 5000, 1.5).collect()}
    assert found == pytest.approx({("web", "en"): 150, ("web", "de"): 1350, ("books", "en"): 1500})


def test_mixed_sources_repeat_and_thin_out(spark):
    table = docs(spark, [words(20) for _ in range(300)])
    found = mixed_sources(table, ["source"], {"source": {"s0": 2, "s1": 1, "s2": 1}}, seed=1).collect()
    tokens = Counter()
    for r in found:
        tokens[r.source] += r.n_tokens
    total = sum(tokens.values())
    assert tokens["s0"] / total == pytest.approx(0.5, abs=0.02)
    assert max(Counter((r.doc_id, r.epoch) for r in found).values()) == 1
    assert mixed_sources(table.limit(0), ["source"], {}).count() == 0


def test_mixing_keeps_clashing_columns_and_tells_null_from_empty(spark):
    table = docs(spark, [words(20) for _ in range(40)]).withColumns({"epoch": F.lit("own"), "N_Tokens": F.col("doc_id"), "domain": F.lit(None).cast("string")})
    kept = repeated_documents(table)
    assert kept.columns == table.columns
    assert all((r.epoch, r.N_Tokens, r.domain) == ("own", r.doc_id, None) for r in kept.collect())
    split = table.withColumn("source", F.when(F.col("doc_id") % 2 == 0, ""))
    taken = Counter(r.source for r in mixed_sources(split, ["source"], {"source": {"": 3}}, budget_share=0.5, tokens=F.lit(1)).collect())
    assert taken[""] > 0 and taken[None] > 0 and taken[""] != taken[None]


def test_shared_lines_of_a_folder_with_a_blank_in_its_name(spark, tmp_path):
    folder = tmp_path / "two words 100%"
    docs(spark, ["a\nb"] * 12 + ["c"]).repartition(3).write.parquet(f"{folder}/documents.parquet")
    assert sorted(r.n_dropped for r in shared_lines(spark, str(folder)).collect()) == [0] + [2] * 12
    docs(spark, ["a"]).limit(0).write.parquet(f"{folder}/none/documents.parquet")
    assert shared_lines(spark, f"{folder}/none").count() == 0


def test_mixed_documents_count_the_tokenizers_tokens(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["the house is on the hill", "la montaña está allí, señor", "x9$ q7# 日本", "", None, words(50)]
    found = mixed_documents(docs(spark, texts * 5))
    assert "_counted" not in found.columns
    rows = found.collect()
    assert rows and all(r.n_tokens == len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in rows)


def test_site_quality_separates_and_shrinks(spark):
    texts = [words(40) if i % 3 else "same " * 40 for i in range(150)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)], "doc_id long, quality int")
    found = {r.doc_id: r for r in site_quality(docs(spark, texts), labels, ["lang", "source"]).collect()}
    assert all(found[i].kept == (i % 3 > 0) for i in range(100, 150)) and len(found) == 152
