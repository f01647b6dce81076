"""Token ids of documents in compact binary blocks."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: How a 64-bit word is used: its top 4 bits select one of these pairs of a count of ids and
#: their width in bits. The last selector marks an escape: the word then holds the position of
#: an id too wide for 60 bits in the block's list of such ids.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1, 1], np.int64)
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60, 60], np.uint64)
ESCAPE = 15
_PAYLOAD = np.uint64(60)

BLOCK_IDS = 1 << 16
GROUP_CHARS = 1 << 20
_BLOCKS = "shard int, first_id long, doc_ids array<long>, n_ids array<int>, words binary, escapes array<binary>"
_DOCUMENTS = "shard int, doc_id long, first_id long, n_tokens long, ids binary"


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Unsigned 64-bit ids as Simple-8b words, and the ids that were too wide for them.

    Each word takes as many of the next ids as fit at one width. As a word of a single id always
    fits, the last word is never padded.
    """
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    if not n:
        return b"", []
    wide = ids >> _PAYLOAD != 0
    best = np.full(n, 13, np.int64)
    narrow = ids.astype(np.uint32) if ids.max() < 1 << 32 else ids  # half as much to go through
    for selector in range(12, -1, -1):
        count = int(COUNTS[selector])
        if count > n:
            break
        over = np.zeros(n + 1, np.int32)
        np.cumsum(narrow >= narrow.dtype.type(1 << int(WIDTHS[selector])), out=over[1:])
        fits = over[count:] == over[:-count]
        if not fits.any():
            break  # shorter widths fit even fewer ids
        best[: n - count + 1][fits] = selector
    best[wide] = ESCAPE
    steps, starts, at = COUNTS[best].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts)
    chosen = best[first]
    words = chosen.astype(np.uint64) << _PAYLOAD
    for selector in np.unique(chosen).tolist():
        rows = np.flatnonzero(chosen == selector)
        if selector == ESCAPE:
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
            continue
        for k in range(int(COUNTS[selector])):
            words[rows] |= ids[first[rows] + k] << (WIDTHS[selector] * np.uint64(k))
    return words.astype("<u8").tobytes(), ids[wide].tolist()


def unpack(words: bytes, escapes: list[int]) -> np.ndarray:
    """The ids that ``pack`` was given, decoded for all words of one selector at a time."""
    packed = np.frombuffer(words, "<u8").astype(np.uint64)
    selectors = (packed >> _PAYLOAD).astype(np.int64)
    first = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    ids = np.empty(int(COUNTS[selectors].sum()), np.uint64)
    for selector in np.unique(selectors).tolist():
        rows = selectors == selector
        if selector == ESCAPE:
            ids[first[rows]] = np.array(escapes, np.uint64)
            continue
        mask = (np.uint64(1) << WIDTHS[selector]) - np.uint64(1)
        for k in range(int(COUNTS[selector])):
            ids[first[rows] + k] = packed[rows] >> (WIDTHS[selector] * np.uint64(k)) & mask
    return ids


def byte_characters() -> str:
    """The character that stands for each byte in the vocabulary of a byte-level BPE tokenizer.

    Printable characters of Latin-1 stand for themselves, the others take those from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(byte if byte in printable else next(others)) for byte in range(256))


#: Letters in every version of Unicode: Latin and Cyrillic ones.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏА-я"


class CachedEncoder:
    """Encodes texts with a byte-level BPE tokenizer, looking repeated words up.

    Such a tokenizer splits a text before it merges, and always before a blank that follows
    anything but white space. A text cut there gives the same ids piece by piece, and many
    pieces have been seen before. New ones of common characters are split here, into runs of
    letters, digits and other marks, and go straight to the tokenizer's merges.

    Strings of special tokens in a text give those tokens, or are ordinary text if ``plain``.
    """

    _AFTER_WORD = re.compile(r"(?<=\w|[.,;:!?]) ")
    # all but contractions and white space that is more than one line end within a piece
    _COMMON = re.compile(rf" ?(?!\n)(?:[!-&(-~{_LETTERS}]|\n(?=\S))+")
    _RUNS = re.compile(rf" ?[{_LETTERS}]+| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\n")

    def __init__(self, tokenizer_file: str, max_pieces: int = 900_000, *, plain: bool = False) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = plain
        self._merged = self._tokenizer.model.tokenize
        self._characters = dict(enumerate(byte_characters()))
        added = [] if plain else [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = [content for content in added if content]
        self._max_pieces = max_pieces
        self._known: dict[str, bytes] = {}  # ids of pieces, without the blank that each begins with
        self._runs: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, worked out for about ``GROUP_CHARS`` characters at a time."""
        group, size = [], 0
        for text in texts:
            if any(content in text for content in self._special):
                group.append([text])
            else:  # blanks after white space may belong to one token with it
                group.append(self._AFTER_WORD.split(text) if re.search(r"\s ", text) else text.split(" "))
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._looked_up(group)
                group, size = [], 0
        yield from self._looked_up(group)

    def _looked_up(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        known = self._known
        for cache in (known, self._runs):
            if len(cache) > self._max_pieces:
                cache.clear()
        new = list({piece for pieces in group for piece in pieces[1:]}.difference(known))
        known.update(zip(new, self._encoded([" " + piece for piece in new]), strict=True))
        for head, pieces in zip(self._encoded([pieces[0] for pieces in group]), group, strict=True):
            yield np.frombuffer(head + b"".join(map(known.__getitem__, pieces[1:])), np.uint32)

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        runs, common = self._runs, self._COMMON.fullmatch
        split = [self._RUNS.findall(piece) if common(piece) else None for piece in pieces]
        for run in {run for found in split if found for run in found}.difference(runs):
            characters = run.encode().decode("latin-1").translate(self._characters)
            runs[run] = array("I", [token.id for token in self._merged(characters)]).tobytes()
        others = [piece for piece, found in zip(pieces, split, strict=True) if found is None]
        ids = iter(self._tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [array("I", next(ids).ids).tobytes() if found is None else b"".join(map(runs.__getitem__, found)) for found in split]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> CachedEncoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return CachedEncoder(tokenizer_file)


def with_token_counts(docs: DataFrame, tokenizer_file: str, column: str) -> DataFrame:
    """``docs`` with the number of ids that token files hold for each ``text``, its end included."""
    at = docs.columns.index("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            counts = [len(ids) + 1 for ids in encoder.encode(text.as_py() or "" for text in batch.column(at))]
            yield batch.append_column(column, pa.array(counts, pa.int64()))

    return docs.mapInArrow(count, StructType([*docs.schema.fields, StructField(column, LongType())]))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Write the token ids of every ``text``, ordered by ``doc_id``, to files under ``path``.

    Each file is a shard, and each of its rows a block of whole documents with ``block_ids``
    ids or a little more: their ``doc_ids`` and lengths ``n_ids``, from which any document can be
    found without decoding the others, and the ids themselves as Simple-8b ``words``. Spark's
    Parquet writer commits the files, so that the work of a lost executor leaves no part of a
    file behind, and any file system that Spark can write will do.

    Each document ends with ``end_id``; a null text is an empty one. Rows without ``doc_id`` come
    first, and rows that repeat one are ordered by text. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        shard, first = TaskContext.get().partitionId(), 0
        docs, ids, size = [], [], 0
        for batch in batches:
            for doc, found in zip(batch.column(0).to_pylist(), encoder.encode(text.as_py() or "" for text in batch.column(1)), strict=True):
                docs.append(doc)
                ids.append(np.append(found, np.uint32(end_id)))
                size += len(ids[-1])
                if size >= block_ids:
                    yield _block(shard, first, docs, ids)
                    first += size
                    docs, ids, size = [], [], 0
        if docs:
            yield _block(shard, first, docs, ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _BLOCKS).write.option("compression", "none").parquet(path)


def _block(shard: int, first: int, docs: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
    words, escapes = pack(np.concatenate(ids))
    return pa.RecordBatch.from_pydict(
        {
            "shard": pa.array([shard], pa.int32()),
            "first_id": pa.array([first], pa.int64()),
            "doc_ids": pa.array([docs], pa.list_(pa.int64())),
            "n_ids": pa.array([[len(x) for x in ids]], pa.list_(pa.int32())),
            "words": pa.array([words], pa.binary()),
            "escapes": pa.array([[x.to_bytes(8, "little") for x in escapes]], pa.list_(pa.binary())),
        }
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files under ``path``.

    Returns ``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens`` and
    ``ids``, unsigned 32-bit little-endian integers side by side. Blocks are decoded where they
    lie; only one total per shard is shuffled.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["words"], [int.from_bytes(x, "little") for x in row["escapes"]]).astype("<u4")
                ends = np.cumsum(row["n_ids"])
                starts = ends - row["n_ids"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["first_id"] + starts, pa.int64()),
                        pa.array(ends - starts, pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["shard", "doc_id", "first_id", "n_tokens", "ids"],
                )

    blocks = spark.read.schema(_BLOCKS).parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda n, x: n + x)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (
        blocks.mapInArrow(decode, _DOCUMENTS)
        .join(F.broadcast(offsets), "shard")
        .select("doc_id", (F.col("before") + F.col("first_id")).alias("start"), "n_tokens", "ids")
    )


def encoded_digest(docs: DataFrame, path: str, tokenizer_file: str) -> DataFrame:
    """Write token files and return where each document lies in them, with the CRC-32 of its ids."""
    write_token_files(docs, path, tokenizer_file)
    return read_token_files(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
