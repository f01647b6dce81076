"""Which tokens of one tokenizer cover the same bytes as which tokens of another."""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinetiq.llm.storage import stored
from kinetiq.llm.token_files import CachedEncoder, byte_characters

BLOCK_CHARS = 1 << 24
GROUP_CHARS = 1 << 20
#: Tokens after which a long text goes on as another one, so that few steps serve many texts.
LANE = 256
#: Links up to which a group of tokens is written out before equal pairs are counted.
SMALL_GROUP = 1 << 12
_ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs binary, times binary, block_pairs array<struct<pair: long, docs: long>>"
)
_SUMMED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class PieceEncoder:
    """Encodes texts with a sentencepiece model whose pieces have blanks at their start only.

    No piece then reaches over the end of a word, so words are encoded on their own and looked up
    when they come back.
    """

    _AFTER_WORD = re.compile("(?<=[^ ]) ")

    def __init__(self, model_file: str, max_words: int = 900_000) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        self._max_words = max_words
        self._blank = {"": array("I", [self.model.piece_to_id("▁")]).tobytes()}
        self._known = dict(self._blank)  # ids of words, with the blank before each

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text; the model puts a blank before it."""
        parts = [self._AFTER_WORD.split(text) if "  " in text or text[:1] == " " else text.split(" ") for text in texts]
        known = self._known
        if len(known) > self._max_words:
            known.clear()
            known.update(self._blank)
        new = list({word for words in parts for word in words}.difference(known))
        known.update(zip(new, (array("I", ids).tobytes() for ids in self.model.encode(new, num_threads=1)), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32) for words in parts]

    def token_bytes(self) -> list[bytes]:
        """What each id stands for."""
        model = self.model
        pieces = ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
        return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces]


class _Pair:
    """Both tokenizers in one worker, with the bytes and the decimal form of their ids."""

    def __init__(self, tokenizer_file: str, model_file: str) -> None:
        from tokenizers import Tokenizer

        self.a, self.b = CachedEncoder(tokenizer_file, plain=True), PieceEncoder(model_file)
        byte = {character: i for i, character in enumerate(byte_characters())}
        vocabulary = Tokenizer.from_file(tokenizer_file).get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self.b_bytes = self.b.token_bytes()
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        ids = [np.char.mod("%d", np.arange(len(table))) for table in (self.a_bytes, self.b_bytes)]
        written = np.concatenate([np.char.add(ids[0], ","), np.char.add(ids[0], "|"), np.char.add(ids[1], ","), np.char.add(ids[1], ";")]).astype("S")
        self.pair_type = np.uint32 if len(self.a_bytes) * len(self.b_bytes) <= 1 << 32 else np.int64
        self.digits = written.view(np.uint8).reshape(len(written), -1)
        self.digit_sizes = np.char.str_len(written)


@lru_cache(maxsize=1)
def _tokenizers(tokenizer_file: str, model_file: str) -> _Pair:
    """One pair per Python worker, so that later tasks find the words of earlier ones."""
    return _Pair(tokenizer_file, model_file)


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of A and of B after which both cut the bytes at the same place.

    ``a_ends`` and ``b_ends`` hold where each token ends in the bytes of all texts side by side,
    and ``starts`` the first A token of each text, which must have one. One pointer per text and
    tokenizer: each step compares the ends that all pointers are at, notes the cuts, and moves
    the pointer that is behind, or both at a cut. Texts that are through leave the state.
    """
    stops = np.append(starts[1:], len(a_ends))
    parts = -(-(stops - starts) // LANE)
    text = np.repeat(np.arange(len(starts)), parts)
    at_a = starts[text] + LANE * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
    stop = np.minimum(at_a + LANE, stops[text])
    at_b = np.searchsorted(b_ends, np.where(at_a > 0, a_ends[at_a - 1], 0), side="right")
    cuts_a, cuts_b = [], []
    while len(at_a):
        end_a, end_b = a_ends[at_a], b_ends[at_b]
        cut = end_a == end_b
        cuts_a.append(at_a[cut])
        cuts_b.append(at_b[cut])
        at_a = at_a + (end_a <= end_b)
        at_b = at_b + (end_b <= end_a)
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    if not cuts_a:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def linked_pairs(a: np.ndarray, b: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All links within groups of tokens: their group, pair of ids (a * ``width`` + b) and number.

    Group i has the tokens from ``a_bounds[i]`` to ``a_bounds[i + 1]`` and likewise for B. A large
    group is reduced to its distinct ids first.
    """
    n_a, n_b = np.diff(a_bounds), np.diff(b_bounds)
    links = n_a * n_b
    large = links > SMALL_GROUP
    small = np.where(large, 0, links)
    group = np.repeat(np.arange(len(links)), small)
    at = np.arange(len(group)) - np.repeat(np.cumsum(small) - small, small)
    row, column = np.divmod(at, n_b[group]) if len(group) else (at, at)
    pairs = a[a_bounds[group] + row].astype(np.int64) * width + b[b_bounds[group] + column]
    found = [(group, pairs, np.ones(len(pairs), np.int64))]
    for i in np.flatnonzero(large).tolist():
        ids_a, times_a = np.unique(a[a_bounds[i] : a_bounds[i + 1]], return_counts=True)
        ids_b, times_b = np.unique(b[b_bounds[i] : b_bounds[i + 1]], return_counts=True)
        pairs = (ids_a.astype(np.int64)[:, None] * width + ids_b).ravel()
        found.append((np.full(len(pairs), i), pairs, np.outer(times_a, times_b).ravel()))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _aligned(texts: list[str], both: _Pair) -> list[dict]:
    """What is known of each text without the others."""
    empty = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": np.empty(0, np.int64), "times": np.empty(0, np.int64)}
    rows = [empty] * len(texts)
    kept, ids_a, ids_b = [], [], []
    for i, (text, a, b) in enumerate(zip(texts, both.a.encode(" " + text for text in texts), both.b.encode(texts), strict=True)):
        given = b" " + text.encode()
        if text and all(b"".join(map(table.__getitem__, ids.tolist())) == given for table, ids in ((both.a_bytes, a), (both.b_bytes, b))):
            kept.append(i)
            ids_a.append(a)
            ids_b.append(b)
    if not kept:
        return rows
    starts = np.cumsum([0, *map(len, ids_a)])
    n_b = [len(ids) for ids in ids_b]
    a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
    cut_a, cut_b = common_cuts(np.cumsum(both.a_sizes[a]), np.cumsum(both.b_sizes[b]), starts[:-1])
    a_bounds, b_bounds = np.append(0, cut_a + 1), np.append(0, cut_b + 1)
    ends = np.searchsorted(cut_a, starts[1:] - 1) + 1  # groups up to the end of each text
    text_of_group = np.repeat(np.arange(len(kept)), np.diff(ends, prepend=0))

    group, pairs, times = linked_pairs(a, b, a_bounds, b_bounds, len(both.b_bytes))
    space = len(both.a_bytes) * len(both.b_bytes)
    keys, where = np.unique(text_of_group[group] * space + pairs, return_inverse=True)
    times = np.bincount(where, times, len(keys)).astype(np.int64)
    first = np.searchsorted(keys, np.arange(len(kept) + 1) * space)

    # the tokens of each group's A side and then those of its B side, as text
    written = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[cut_a], last_b[cut_b] = True, True
    groups_a, groups_b = (np.repeat(np.arange(len(cut_a)), np.diff(bounds)) for bounds in (a_bounds, b_bounds))
    written[np.arange(len(a)) + b_bounds[groups_a]] = a + last_a * len(both.a_bytes)
    written[np.arange(len(b)) + a_bounds[groups_b + 1]] = b + last_b * len(both.b_bytes) + 2 * len(both.a_bytes)
    digits = both.digits[written].ravel()
    digits = digits[digits != 0].tobytes()
    reach = np.append(0, np.cumsum(both.digit_sizes[written]))[starts + np.cumsum([0, *n_b])]

    for k, i in enumerate(kept):
        of_text = slice(first[k], first[k + 1])
        rows[i] = {
            "n_a": int(starts[k + 1] - starts[k]),
            "n_b": n_b[k],
            "n_groups": int(ends[k] - (ends[k - 1] if k else 0)),
            "n_links": int(times[of_text].sum()),
            "groups_sha256": hashlib.sha256(digits[reach[k] : reach[k + 1] - 1]).hexdigest(),
            "pairs": keys[of_text] - k * space,
            "times": times[of_text],
        }
    return rows


def aligned_tokens(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Every text of ``docs`` under both tokenizers, and how often the linked ids go together.

    A is the byte-level BPE tokenizer in ``tokenizer_file``, for a blank and the text; B the
    sentencepiece model in ``model_file``, which adds the blank itself. Byte offsets where tokens
    of both end cut the tokens into groups, and within a group each A token is linked with each B
    token. Returns for each row ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    ``n_best``, the links whose pair of ids is in as many documents as any pair of that A id;
    ``count_sum``, the documents of each link's pair, added up; and ``groups_sha256``, the digest
    of all groups as ``a1,a2|b1;a3|b2,b3``.

    Texts that are null or empty, or that one of the tokenizers doesn't keep byte by byte, have no
    tokens: zeros and an empty string. Special tokens' strings are ordinary text. Rows that repeat
    an id are documents each; other columns are ignored; an empty table gives no rows.

    Pairs are counted in blocks of about ``BLOCK_CHARS`` characters before they are shuffled, and
    go back to their blocks with the counts of the whole corpus.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(tokenizer_file, model_file)
        block, size, seen = TaskContext.get().partitionId() << 32, 0, []
        ids, texts, chars, waiting = [], [], 0, None

        def done(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal block, size, seen, ids, texts, chars
            rows = _aligned(texts, both)
            seen.extend(row["pairs"].astype(np.int64) for row in rows)
            size += chars
            pairs = [None] * len(rows)
            ends = last or size >= BLOCK_CHARS
            if ends and rows:
                found, docs = np.unique(np.concatenate(seen), return_counts=True)
                pairs[-1] = [{"pair": p, "docs": n} for p, n in zip(found.tolist(), docs.tolist(), strict=True)]
            yield _rows(block, ids, rows, pairs, both.pair_type)
            ids, texts, chars = [], [], 0
            if ends:
                block, size, seen = block + 1, 0, []

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if chars >= GROUP_CHARS:  # only now is it known that this row isn't the last
                    yield from done(last=False)
                ids.append(doc)
                texts.append(text or "")
                chars += len(texts[-1])
        if ids:
            yield from done(last=True)

    aligned = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, _ALIGNED), "aligned-tokens")
    both = _tokenizers(tokenizer_file, model_file)
    width, pair_type = len(both.b_bytes), both.pair_type
    in_blocks = aligned.where("block_pairs is not null").select("block", F.inline("block_pairs"))
    counts = in_blocks.groupBy("pair").agg(F.sum("docs").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    counts = counts.withColumn("best", F.col("count") == highest)
    known = in_blocks.select(F.col("block").alias("of_block"), "pair").join(counts, "pair")

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(pair := known["pair"].to_numpy())
        pair, count, best = pair[order], known["count"].to_numpy()[order], known["best"].to_numpy()[order]
        n_best, count_sum = [], []
        for pairs, times in zip(rows["pairs"], rows["times"], strict=True):
            at = np.searchsorted(pair, np.frombuffer(pairs.as_py(), pair_type))
            times = np.frombuffer(times.as_py(), np.uint32).astype(np.int64)
            n_best.append(int(times[best[at]].sum()))
            count_sum.append(int((times * count[at]).sum()))
        summed = rows.drop_columns(["block", "pairs", "times"])
        return summed.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64())).select(_COLUMNS)

    rows = aligned.drop("block_pairs").groupBy("block")
    return rows.cogroup(known.groupBy("of_block")).applyInArrow(add_up, _SUMMED)


_COLUMNS = [field.split()[0] for field in _SUMMED.split(", ")]


def _rows(block: int, ids: list[int | None], rows: list[dict], block_pairs: list, pair_type: type) -> pa.RecordBatch:
    whole = {name: pa.array([row[name] for row in rows], pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")}
    return pa.RecordBatch.from_pydict(
        {
            "block": pa.array([block] * len(ids), pa.int64()),
            "doc_id": pa.array(ids, pa.int64()),
            **whole,
            "groups_sha256": pa.array([row["groups_sha256"] for row in rows], pa.string()),
            "pairs": pa.array([row["pairs"].astype(pair_type).tobytes() for row in rows], pa.binary()),
            "times": pa.array([row["times"].astype(np.uint32).tobytes() for row in rows], pa.binary()),
            "block_pairs": pa.array(block_pairs, pa.list_(pa.struct([("pair", pa.int64()), ("docs", pa.int64())]))),
        }
    )
