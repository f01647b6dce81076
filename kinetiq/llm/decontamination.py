"""Find and remove passages of benchmark items in training documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.storage import stored

WINDOW_WORDS = 13
#: Words of items that one automaton holds; more items are matched in further blocks.
BLOCK_WORDS = 500_000

#: Bytes of a UTF-8 text: A-Z become a-z; digits, letters and all of non-ASCII stay; the rest parts words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

_MATCHES = "row long, doc_id long, n_words long, spans array<struct<first: int, last: int>>, items array<string>"


def item_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters, in lower case."""
    return text.translate(_WORD_BYTES).split() if text else []


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    It reads a document word by word and always knows the longest run of words, ending here,
    that occurs in some item. Each state stands for runs with the same set of occurrences, so
    the items that hold a run are known per state. A run counts if it has ``window`` words, or
    if it is a whole item of fewer.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW_WORDS) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends: dict[int, set[str]] = {}
        whole: dict[int, set[str]] = {}
        self.shortest = window
        for item, words in items:
            if not words:
                continue
            self.shortest = min(self.shortest, len(words))
            state, path = 0, []
            for word in words:
                state = self._extend(state, self.vocabulary.setdefault(word, len(self.vocabulary)))
                path.append(state)
            for at in path:
                ends.setdefault(at, set()).add(item)
            if len(words) < window:
                whole.setdefault(state, set()).add(item)
        self._report(ends, whole)

    def _extend(self, last: int, word: int) -> int:
        """Add one word to the item that ends in ``last``; returns the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, self.length[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Part the shorter runs of ``known`` off, as they now occur in more places."""
        part = self._state(dict(self.next[known]), self.length[at] + 1)
        self.link[part], self.link[known] = self.link[known], part
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = part
            at = self.link[at]
        return part

    def _state(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(-1)
        return len(self.next) - 1

    def _report(self, ends: dict[int, set[str]], whole: dict[int, set[str]]) -> None:
        """For each state, the state whose runs include the last ``window`` words, and short items that end there."""
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):  # an occurrence of a run is one of each of its endings
            if self.link[state] > 0 and state in ends:
                ends.setdefault(self.link[state], set()).update(ends[state])
        self.full: list[int] = [0] * len(self.next)
        self.short: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in order:
            link = self.link[state]
            if self.length[link] >= self.window:
                self.full[state] = self.full[link]
            elif self.length[state] >= self.window:
                self.full[state] = state
            self.short[state] = self.short[link]
            if state in whole:
                self.short[state] = (*self.short[link], (self.length[state], frozenset(whole[state])))
        self.holders = {state: frozenset(ends[state]) for state in set(self.full) - {0}}

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words that lie in an occurrence of a window, and the items those windows come from.

        Spans are pairs of the first and the last word's position, in order, neither touching
        nor overlapping.
        """
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        get = self.vocabulary.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        known = np.concatenate(([0], ids >= 0, [0])).astype(np.int8)
        edges = np.flatnonzero(np.diff(known))
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if stop - start < self.shortest:  # no match can cross a word that no item has
                continue
            state = length = 0
            for i, word in enumerate(ids[start:stop].tolist(), start):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state].get(word, 0)
                length = length + 1 if state else 0
                hit = 0
                if length >= self.window:
                    hit = self.window
                    items |= self.holders[self.full[state]]
                for n, whole in self.short[state]:
                    if n <= length:
                        hit = max(hit, n)
                        items |= whole
                if hit:
                    first = i - hit + 1
                    while spans and spans[-1][1] >= first - 1:
                        first = min(first, spans.pop()[0])
                    spans.append((first, i))
        return spans, items


def benchmark_matches(docs: DataFrame, items: DataFrame, *, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where each document repeats benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; further
    columns are ignored. Returns one row per document: ``doc_id``, ``n_words``, ``spans`` of
    word positions inside an occurrence of a window, and ``items``, the ids (as sorted strings)
    with an occurring window. Null and empty texts have no words and match nothing; items
    without words or without an id are ignored; equal items are all reported. Repeated
    documents and those without ``doc_id`` get a row each.

    Documents are streamed past an automaton of the items, without a shuffle. An automaton
    holds at most ``block_words`` words (and at least one item), which bounds what is broadcast
    and what the driver builds. More items make more blocks; the documents are then stored once
    with a number for each row, by which the matches of all blocks are united.
    """
    context = docs.sparkSession.sparkContext
    automata = [context.broadcast(automaton) for automaton in _automata(items, window, block_words)]
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    if len(automata) < 2:
        return _matched(texts, *automata or [context.broadcast(ItemAutomaton([], window))]).drop("row")
    texts = stored(texts, "numbered-texts")
    blocks = [_matched(texts, automaton) for automaton in automata]
    united = blocks[0]
    for block in blocks[1:]:
        united = united.unionByName(block)
    joined = united.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items")
    )
    merged = F.aggregate(
        F.array_sort("spans"),
        F.expr("cast(array() as array<struct<first: int, last: int>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["last"] >= s["first"] - 1),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["last"], s["last"]).alias("last"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return joined.select("doc_id", "n_words", F.when(F.size("spans") > 0, merged).otherwise(F.col("spans")).alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))


def contamination(docs: DataFrame, items: DataFrame, *, min_percent: int = 5, **settings: int) -> DataFrame:
    """``benchmark_matches`` with a verdict per document.

    Adds ``n_hit``, the words inside spans, and ``contaminated``, true if these are at least one
    and at least ``min_percent`` of all words.
    """
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    found = benchmark_matches(docs, items, **settings).withColumn("n_hit", hit)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")))


def contamination_digest(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Verdict per document with the number and the SHA-256 of the matched items' ids."""
    return contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def without_contaminated(docs: DataFrame, items: DataFrame, *, min_percent: int = 5, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without those that repeat benchmark items in ``min_percent`` of their words or more.

    All other rows stay with all their columns as they are, also those without ``doc_id``.
    """
    found = contamination(docs, items, min_percent=min_percent, window=window)
    return docs.join(found.where("contaminated").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_matched_spans(docs: DataFrame, items: DataFrame, *, min_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every matched span of ``min_words`` words or more cut out of ``text``.

    Only spans go, with what stands between their words; the text around them stays as it is.
    Null texts stay null.
    """
    automata = list(_automata(items, WINDOW_WORDS, BLOCK_WORDS))
    at = docs.columns.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_cut(t, automata, min_words) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(cut, docs.schema)


def _cut(text: str | None, automata: list[ItemAutomaton], min_words: int) -> str | None:
    if not text:
        return text
    raw = text.encode()
    words = item_words(raw)
    drop = sorted(s for a in automata for s in a.match(words)[0] if s[1] - s[0] + 1 >= min_words)
    if not drop:
        return text
    marks = np.frombuffer(b" " + raw.translate(_WORD_BYTES) + b" ", np.uint8) != 32
    edges = np.flatnonzero(np.diff(marks))
    starts, stops = edges[::2], edges[1::2]
    kept, at = [], 0
    for first, last in drop:
        kept.append(raw[at : max(at, starts[first])])
        at = max(at, int(stops[last]))
    return b"".join([*kept, raw[at:]]).decode()


def _automata(items: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """Automata over all items, read from the executors one partition at a time."""
    block: list[tuple[str, list[bytes]]] = []
    size = 0
    rows = items.where("item_id is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item, text in rows.toLocalIterator():
        words = item_words(bytes(text) if text else None)
        if block and size + len(words) > block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    if block:
        yield ItemAutomaton(block, window)


def _matched(texts: DataFrame, shared: Broadcast[ItemAutomaton]) -> DataFrame:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, items = [], [], []
            for text in batch.column(2):
                words = item_words(text.as_py())
                found, held = shared.value.match(words)
                counts.append(len(words))
                spans.append([{"first": a, "last": b} for a, b in found])
                items.append(sorted(held))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1).cast(pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                    pa.array(items, pa.list_(pa.string())),
                ],
                ["row", "doc_id", "n_words", "spans", "items"],
            )

    return texts.mapInArrow(match, _MATCHES)
