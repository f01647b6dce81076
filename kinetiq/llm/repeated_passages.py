"""Passages that documents share byte for byte, found by merging Burrows-Wheeler transforms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH = 50
BLOCK_BYTES = 1 << 24
BUCKET_BYTES = 1 << 22
#: Text to merge at a time; little enough for a processor's cache and for few different symbols.
MERGED_BYTES = 1 << 19
_END = 0xFF  # not a byte of any UTF-8 text
_HASHES = np.random.default_rng(11).integers(1 << 63, size=256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15  # odd, so that multiplying loses nothing
_PIECES = "bucket long, doc long, text_key int, pieces binary, texts binary"
_SPANS = "doc long, text_key int, first int, past int"
#: As much of a piece's value as tells most pieces of a bucket apart. More would only be shuffled.
_VALUE = np.uint64(0xFFFFFF)
#: A piece of text: its place among all texts, its document and where it starts there, and how many
#: strings start in it.
_PIECE = np.dtype([("value", "<u4"), ("doc", "<i8"), ("text_key", "<i4"), ("start", "<i4"), ("n", "<i4")])


def lowest_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes in ``data``, the lowest hash of the shorter ones within.

    Equal strings have equal values wherever they are, and neighbours mostly share theirs.
    """
    size = 1 << (length // 3).bit_length() - 1 if length >= 3 else 1
    n, found = len(data) - length + 1, []
    for at in range(0, n, 1 << 17):
        x, power, done = _HASHES[data[at : at + (1 << 17) + length - 1]], _STEP, 1
        while done < size:
            x, power, done = x[:-done] * np.uint64(power) + x[done:], power * power % 2**64, done * 2
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
        window, done = length - size + 1, 1
        while done * 2 <= window:
            x, done = np.minimum(x[:-done], x[done:]), done * 2
        found.append(np.minimum(x[: len(x) - (window - done)], x[window - done :]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _shared_runs(texts: Sequence[bytes], group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The parts of texts whose strings of ``length`` bytes may occur again in the same group.

    Returns the text and offset of each part, and the part. Strings are told apart by a hash, so a
    part may hold some that are not repeated, but no repeated string is left out.
    """
    joined = b"".join(texts)
    data, sizes = np.frombuffer(joined, np.uint8), np.array([len(text) for text in texts])
    starts, text = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    size = 1 << length.bit_length() - 1
    value = np.empty(len(data) - length + 1, np.uint64)
    for at in range(0, len(value), 1 << 17):
        x, power, done = _HASHES[data[at : at + (1 << 17) + length - 1]], _STEP, 1
        while done < size:
            x, power, done = x[:-done] * np.uint64(power) + x[done:], power * power % 2**64, done * 2
        rest = length - size  # two overlapping halves cover the string
        x = (x[: len(x) - rest] ^ (x[: len(x) - rest] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + x[rest:]
        value[at : at + (1 << 17)] = x
    place = np.flatnonzero(text[: len(value)] == text[length - 1 :])
    value = (value[place] + group[text[place]].astype(np.uint64) * np.uint64(0x94D049BB133111EB)) * np.uint64(_STEP)
    # most strings that come once are alone in a table of counts, which saves sorting them
    slot = (value >> np.uint64(64 - (4 * len(value)).bit_length())).astype(np.int64)
    several = np.bincount(slot)[slot] > 1
    place, value = place[several], value[several]
    order = np.argsort(value)
    same = np.diff(value[order]) == 0
    again = np.zeros(len(place), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    place = place[again]
    new = np.append(True, (np.diff(place) != 1) | (np.diff(text[place]) != 0))[: len(place)]
    first, last = place[new], place[np.append(new[1:], True)[: len(place)]]
    return text[first], first - starts[text[first]], [joined[a : b + length] for a, b in zip(first.tolist(), last.tolist(), strict=True)]


def _cut(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one value: the value, text, first byte and number of strings of each."""
    value = lowest_hashes(data, length)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    inside = text[: len(value)] == text[length - 1 :]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (inside[1:] != inside[:-1])
    new[1:] |= text[1 : len(value)] != text[: len(value) - 1]
    first = np.flatnonzero(new)
    n = np.diff(first, append=len(value))
    kept = inside[first]
    first, n = first[kept], n[kept]
    return value[first], text[first], first, n


def shard_transform(symbols: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, the symbol before each, and the place of the suffix that it begins.

    ``before`` and ``after`` lead from each symbol to its neighbours, in circles through the zeros
    that end each string.
    """
    ends = symbols == 0
    rank = symbols.astype(np.int64) + ends.sum()
    rank[ends] = np.arange(ends.sum())  # no two ends are equal, so no two suffixes are
    order = None
    while order is None or ranks[-1] < len(symbols) - 1:
        key = rank * (int(rank.max()) + 1) + rank[after]
        order = np.argsort(key)
        ranks = np.append(0, np.cumsum(np.diff(key[order]) != 0))
        rank[order] = ranks
        after = after[after]
    return order, symbols[before[order]], rank[before[order]]


def repeated_intervals(texts: Sequence[bytes], shards: Sequence[int], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which strings of ``length`` bytes are equal, in texts that lie in different shards.

    Returns the text and offset of every such string, and the interval it lies in: strings are
    equal if they share one. ``shards`` gives the shard of each text, in ascending order.

    Each shard has its own Burrows-Wheeler transform. They are merged without sorting suffixes
    again: when all suffixes are in order by their first k symbols, taking them by the symbol before
    each puts those in order by k + 1. The round in which two neighbours part tells how much they
    have in common. A symbol is several bytes long, and each text enters once for each place where
    the first symbol can begin, which saves as many rounds.
    """
    sizes = np.array([len(text) for text in texts])
    for width in (5, 4, 3, 2, 1):
        if length % width:
            continue
        data = np.frombuffer(b"".join(text + bytes([_END]) * width for text in texts) + bytes([_END]) * width, np.uint8).astype(np.int64)
        base = np.cumsum(sizes + width) - sizes - width
        packed = data[: len(data) - width]
        for i in range(1, width):
            packed = packed << 8 | data[i : len(data) - width + i]
        values, symbols = np.unique(packed, return_inverse=True)
        if len(values) < (1 << 16) - 1 or width == 1:
            break
    text = np.repeat(np.arange(len(texts)), sizes + width)
    offset = np.arange(len(text)) - base[text]
    size = sizes[text]
    symbols = np.where(offset >= size, 0, symbols + 1).astype(np.uint16)
    after = base[text] + np.where(offset < size, offset + width, offset % width)
    before = np.empty_like(after)
    before[after] = np.arange(len(after))

    cuts = np.flatnonzero(np.diff(np.asarray(shards)[text], prepend=-1, append=-1))
    parts = [(a, *shard_transform(symbols[a:b], before[a:b] - a, after[a:b] - a)) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
    suffixes, transform, leads_to = (np.concatenate(found) for found in zip(*((a + order, last, a + lead) for a, order, last, lead in parts), strict=True))

    place, interval = np.arange(len(text)), np.zeros(len(text), np.int32)
    common = np.full(len(text), length)
    for k in range(0, length, width):
        last = transform[place]
        order = np.argsort(last, kind="stable")
        last, interval, place = last[order], interval[order], leads_to[place[order]]
        parted = np.ones(len(text), bool)
        parted[1:] = (last[1:] != last[:-1]) | (interval[1:] != interval[:-1])
        common[parted & (common == length)] = k
        interval = np.cumsum(parted, dtype=np.int32)
    at = suffixes[place]
    interval = np.cumsum(common < length)
    whole = offset[at] + length <= size[at]
    return text[at][whole], offset[at][whole], interval[whole]


def shared_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where ``docs`` repeat strings of ``length`` bytes that start in a document with a smaller id.

    Returns ``doc`` and ``text_key`` as ``_keys`` makes them, and the bytes from ``first`` up to
    ``past``. Spans overlap and touch.

    Texts are cut into pieces so that equal strings lie in pieces with the same value. Of equal
    pieces in a block of documents, only that of the smallest id goes on. The others are resolved
    at once, so that a passage that very many documents share arrives once per block. Pieces meet
    by value, in buckets of a size that doesn't depend on the number of documents.
    """
    rows = docs.select(*_keys(), F.col("text").cast("binary").alias("text")).where(F.octet_length("text") >= length)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                held.append(row)
                size += len(row[2])
                if size >= BLOCK_BYTES:
                    yield from _pieces(held, length, buckets)
                    held, size = [], 0
        if held:
            yield from _pieces(held, length, buckets)

    def meet(table: pa.Table) -> pa.Table:
        return _met(table, length)

    return rows.mapInArrow(cut, _PIECES).groupBy("bucket").applyInArrow(meet, _SPANS)


def _keys() -> list[Column]:
    """A document's id, where null is the smallest, and what tells texts of one id apart."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), F.hash("text").alias("text_key")]


def _pieces(rows: list[tuple[int, int, bytes]], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    rows.sort(key=lambda row: row[0])
    ends = np.cumsum([len(row[2]) for row in rows])
    starts = np.append(0, ends)
    joined = b"".join(row[2] for row in rows)
    value, text, first, n = _cut(np.frombuffer(joined, np.uint8), ends, length)
    ids, keys = np.array([row[0] for row in rows]), np.array([row[1] for row in rows], np.int32)

    # of equal pieces, which come in the order of ids, those of the smallest id go on
    _, group, times = np.unique(value, return_inverse=True, return_counts=True)
    smallest, later = {}, np.zeros(len(value), bool)
    again = np.flatnonzero(times[group] > 1)
    for i, a, b, doc in zip(again.tolist(), first[again].tolist(), (first + n + length - 1)[again].tolist(), ids[text[again]].tolist(), strict=True):
        later[i] = smallest.setdefault(joined[a:b], doc) < doc

    bucket = (value % np.uint64(buckets)).astype(np.int64)
    done = np.flatnonzero(later)
    if len(done):  # neighbours as one span
        a, b, of = first[done], (first + n + length - 1)[done], text[done]
        new = np.ones(len(done), bool)
        new[1:] = (of[1:] != of[:-1]) | (a[1:] > b[:-1])
        at = np.flatnonzero(new)
        spans = np.zeros(len(at), _PIECE)
        spans["start"], spans["n"] = a[at] - starts[of[at]], np.append(b[at[1:] - 1], b[-1]) - a[at]
        bounds = np.flatnonzero(np.diff(of[at], prepend=-1, append=-1))
        for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            row = int(of[at[i]])
            yield _row(int(bucket[done[at[i]]]), int(ids[row]), int(keys[row]), spans[i:j].tobytes(), None)
    going = np.flatnonzero(~later)
    going = going[np.argsort(bucket[going], kind="stable")]
    pieces = np.zeros(len(going), _PIECE)
    of = text[going]
    pieces["value"], pieces["doc"], pieces["text_key"] = value[going] >> np.uint64(20) & _VALUE, ids[of], keys[of]
    pieces["start"], pieces["n"] = first[going] - starts[of], n[going]
    bounds = np.flatnonzero(np.diff(bucket[going], prepend=-1, append=-1))
    for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        texts = b"".join(joined[a : a + k + length - 1] for a, k in zip(first[going[i:j]].tolist(), n[going[i:j]].tolist(), strict=True))
        columns = b"".join(pieces[name][i:j].tobytes() for name in _PIECE.names)  # alike bytes side by side
        yield _row(int(bucket[going[i]]), None, None, _packed(columns), _packed(texts))


def _packed(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(data)


def _unpacked(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _row(*values: object) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], ["bucket", "doc", "text_key", "pieces", "texts"])


def _met(table: pa.Table, length: int) -> pa.Table:
    """Spans of one bucket: those resolved before, and those of pieces that meet here."""
    found, shards, blobs = [], [], []
    for row in table.to_pylist():
        if row["texts"] is None:
            spans = np.frombuffer(row["pieces"], _PIECE)
            found.append((np.full(len(spans), row["doc"]), np.full(len(spans), row["text_key"]), spans["start"], spans["start"] + spans["n"]))
            continue
        columns = _unpacked(row["pieces"])
        pieces = np.empty(len(columns) // _PIECE.itemsize, _PIECE)
        at = 0
        for name in _PIECE.names:
            kind = _PIECE[name]
            pieces[name] = np.frombuffer(columns, kind, len(pieces), at)
            at += len(pieces) * kind.itemsize
        shards.append(pieces)
        blobs.append(row["texts"])
    if shards:
        found += _merged(shards, blobs, length)
    whole = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.empty(0)] * 4
    types = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
    return pa.table([pa.array(x.astype(t.to_pandas_dtype()), t) for x, t in zip(whole, types, strict=True)], names=["doc", "text_key", "first", "past"])


def _merged(shards: list[np.ndarray], blobs: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    _, group, times = np.unique(np.concatenate([pieces["value"] for pieces in shards]), return_inverse=True, return_counts=True)
    known: dict[bytes, int] = {}
    kept, text_of, shard_of, group_of, at = [], [], [], [], 0
    for shard, (pieces, blob) in enumerate(zip(shards, blobs, strict=True)):
        of = group[at : at + len(pieces)]
        at += len(pieces)
        again = np.flatnonzero(times[of] > 1)
        if not len(again):
            continue
        texts = _unpacked(blob)
        ends = np.cumsum(pieces["n"].astype(np.int64) + length - 1)
        for g, a, b in zip(of[again].tolist(), (ends - pieces["n"] - length + 1)[again].tolist(), ends[again].tolist(), strict=True):
            i = known.setdefault(texts[a:b], len(known))
            if i == len(shard_of):
                shard_of.append(shard)
                group_of.append(g)
            text_of.append(i)
        kept.append(pieces[again])
    if not kept:
        return
    pieces, text_of, group_of = np.concatenate(kept), np.array(text_of), np.array(group_of)
    smallest = np.full(len(known), 2**63 - 1)
    np.minimum.at(smallest, text_of, pieces["doc"])

    # a piece that only ever comes with one text has nothing to be merged with
    alone = np.bincount(group_of)[group_of] == 1
    whole = alone[text_of] & (smallest[text_of] < pieces["doc"])
    yield pieces["doc"][whole], pieces["text_key"][whole], pieces["start"][whole], (pieces["start"] + pieces["n"] + length - 1)[whole]
    merged = np.flatnonzero(~alone)
    if not len(merged):
        return
    texts = list(known)
    sizes = np.array([len(texts[i]) - length + 1 for i in merged.tolist()])
    base = np.cumsum(sizes) - sizes
    by_string = np.repeat(smallest[merged], sizes)
    of, at, runs = _shared_runs([texts[i] for i in merged.tolist()], group_of[merged], length)
    if runs:
        of = merged[of]
        text, offset, interval = _in_parts(runs, np.array(shard_of)[of].tolist(), group_of[of], length)
        first = np.flatnonzero(np.diff(interval, prepend=-1))
        lowest = np.minimum.reduceat(smallest[of[text]], first)
        begin = np.zeros(len(known), np.int64)
        begin[merged] = base
        by_string[begin[of[text]] + at[text] + offset] = np.repeat(lowest, np.diff(first, append=len(interval)))

    place = np.full(len(known), -1)
    place[merged] = np.arange(len(merged))
    pieces, of = pieces[~alone[text_of]], place[text_of[~alone[text_of]]]
    piece = np.repeat(np.arange(len(pieces)), pieces["n"])
    string = np.arange(len(piece)) - np.repeat(np.cumsum(pieces["n"]) - pieces["n"], pieces["n"])
    gone = by_string[base[of[piece]] + string] < pieces["doc"][piece]
    edge = np.diff(gone.astype(np.int8), prepend=0) == 1
    edge |= gone & (string == 0)
    last = gone & (np.append(~gone[1:], True) | np.append(string[1:] == 0, True))
    a, b = np.flatnonzero(edge), np.flatnonzero(last)
    owner = pieces[piece[a]]
    yield owner["doc"], owner["text_key"], owner["start"] + string[a], owner["start"] + string[b] + length


def _in_parts(texts: list[bytes], shards: list[int], group: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``repeated_intervals`` of texts that can only match within their group, for some groups at a time."""
    order = np.argsort(group, kind="stable")
    before = np.cumsum([0, *(len(texts[i]) for i in order[:-1].tolist())])
    first = np.append(True, np.diff(group[order]) != 0)
    part = np.empty(len(texts), np.int64)
    part[order] = before[first][np.cumsum(first) - 1] // MERGED_BYTES
    found, seen = [], 0
    for k in np.unique(part).tolist():
        chosen = np.flatnonzero(part == k)  # in the order of shards
        text, offset, interval = repeated_intervals([texts[i] for i in chosen.tolist()], [shards[i] for i in chosen.tolist()], length)
        found.append((chosen[text], offset, interval + seen))
        seen += int(interval.max()) + 1
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every text without the strings that documents with smaller ids have too.

    Each byte goes that is covered by a string of ``length`` bytes that also starts in a document
    with a smaller ``doc_id``; matches never reach from one document into the next, and texts are
    compared as given, not as they are left. Returns for each row ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the bytes that stay.

    A null text is an empty one. A null id is smaller than any other. Rows that share an id are no
    reason to remove anything from each other. Other columns are ignored.
    """
    spans = shared_spans(docs, length).groupBy("doc", "text_key").agg(F.collect_list(F.struct("first", "past")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), *_keys())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(1, "text", pa.array([_packed(text.as_py()) for text in batch["text"]], pa.binary()))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for packed, spans in zip(batch["text"], batch["spans"], strict=True):
                text = _unpacked(packed.as_py())
                kept, at, removed, runs = [], 0, 0, 0
                if spans.is_valid:
                    first, past = (x.to_numpy() for x in spans.values.flatten())
                    order = np.argsort(first)
                    first, past = first[order], np.maximum.accumulate(past[order])
                    new = np.append(True, first[1:] > past[:-1])
                    for a, b in zip(first[new].tolist(), past[np.append(new[1:], True)].tolist(), strict=True):
                        kept.append(text[at:a])
                        at, removed, runs = b, removed + b - a, runs + 1
                kept.append(text[at:])
                out.append((len(text), removed, runs, b"".join(kept)))
            columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(),) * 3 + (pa.binary(),), strict=True)] if out else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    packed = rows.mapInArrow(pack, rows.schema)  # half of what would be shuffled otherwise
    joined = packed.join(spans, ["doc", "text_key"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_digest(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``without_repeats`` with the SHA-256 of the bytes that stay."""
    return without_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
