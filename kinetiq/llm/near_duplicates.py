"""Near-duplicate documents by MinHash, exact confirmation and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kinetiq.llm.components import connected_components
from kinetiq.llm.shingles import mixed, shingle_set
from kinetiq.llm.storage import stored

BANDS, ROWS = 32, 4  # a pair at a similarity of 0.75 shares no band in 5 of a million cases
_FEATURES = "doc_id long, n_shingles long, content binary, bands array<long>, sketch array<long>"
#: A sketch has two bits of each minimum, 256 in all. At a similarity of 0.75, 32 of them differ
#: on average, with a deviation of 6.3; a pair is given up beyond six deviations.
MINIMA_BITS_APART = 70
#: Then it has one bit for each of so many slots that shingles fall into: whether their number is
#: odd. No more of these bits differ than two sets have shingles apart.
PARITY_BITS = 1024


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked if the sets of their word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; groups are the connected components of these links. Returns one
    row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest ``doc_id`` of the
    group) and ``kept``, true for that smallest one.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored. Null, empty and blank
    texts have no shingles and stand alone. Rows without ``doc_id`` are left out. Of rows that
    repeat a ``doc_id``, one text counts. An empty table gives no rows.

    1. Documents with equal shingle sets collapse into their smallest ``doc_id``.
    2. 128 universal hash minima per set form 32 bands. Members of a band's bucket are compared
       with the bucket's smallest document, so a bucket of n documents costs n comparisons.
    3. What is then still split between groups within a bucket is compared as well, so that no
       link is lost. Sizes and sketches rule out most pairs before any text moves; the rest are
       confirmed on the full sets.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
    features = stored(texts.mapInArrow(_features_of(shingle_words), _FEATURES), "minhash")
    sets = features.groupBy("doc_id").agg(F.min(F.struct("content", "n_shingles")).alias("s")).select("doc_id", "s.*")
    classes = sets.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("node"))
    nodes = stored(
        features.dropDuplicates(["doc_id"]).join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"),
        "distinct-sets",
    )

    entries = nodes.select(F.col("doc_id").alias("node"), F.explode("bands").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    entries = stored(entries.join(hubs.drop("last"), "bucket"), "buckets")
    light = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "sketch")
    starred = (
        entries.where("node <> hub")
        .select(F.col("node").alias("a"), F.col("hub").alias("b"))
        .distinct()
        .join(light.select(F.col("node").alias("a"), F.struct("n", "sketch").alias("x")), "a")
        .join(light.select(F.col("node").alias("b"), F.struct("n", "sketch").alias("y")), "b")
        .where(_may_match(percent, "x", "y"))
        .select("a", "b")
    )
    links = _confirmed(starred, texts, shingle_words, percent)
    first = connected_components(links)

    labelled = entries.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = labelled.where("node = hub").select("bucket", F.col("component").alias("main"))
    labelled = stored(labelled.join(main, "bucket"), "labelled-buckets")
    others = labelled.where("node <> hub").drop("hub")
    split = others.groupBy("bucket").agg(F.count("*").alias("n"), F.bool_or(F.col("component") != F.col("main")).alias("split"))
    others = stored(others.join(split.where("split and n > 1").select("bucket"), "bucket", "left_semi"), "split-buckets")
    others = others.join(light, "node")
    sides = [F.struct("node", "component", "n", "sketch").alias(side) for side in "ab"]
    crossing = (
        others.where("component <> main").select("bucket", sides[0])
        .join(others.select("bucket", "main", sides[1]), "bucket")
        .where("a.component <> b.component and (b.component = main or a.node < b.node)")
        .where(_may_match(percent))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )
    crossing = stored(crossing, "crossing-pairs")
    if not crossing.isEmpty():
        links = links.unionByName(_confirmed(crossing, texts, shingle_words, percent))
        first = connected_components(links)

    groups = classes.join(first, "node", "left").select("content", F.coalesce("component", "node").alias("component_id"))
    return (
        sets.join(groups, "content", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns unchanged.

    Rows without ``doc_id`` stay; rows that repeat a ``doc_id`` stay or go together.
    """
    copies = near_duplicates(docs, **settings).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def _may_match(percent: int, a: str = "a", b: str = "b") -> Column:
    """False only for pairs whose sizes or sketches put the wanted similarity out of reach."""
    apart = [F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(4 + PARITY_BITS // 64)]
    n_a, n_b = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (
        (F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * percent)
        & (sum(apart[:4]) <= MINIMA_BITS_APART)
        & (sum(apart[4:]) * (100 + percent) <= (n_a + n_b) * (100 - percent))
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: tuple[int | None, np.ndarray] = (None, np.empty(0, np.uint64))
        for batch in batches:
            a, b = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found = []
            for i, hub in enumerate(b):
                if known[0] != hub:
                    known = hub, shingle_set(batch.column(3)[i].as_py(), shingle_words)
                own, other = shingle_set(batch.column(2)[i].as_py(), shingle_words), known[1]
                both = len(np.intersect1d(own, other, assume_unique=True))
                found.append(100 * both >= percent * (len(own) + len(other) - both))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, ok in zip(side, found, strict=True) if ok], pa.int64()) for side in (a, b)], ["a", "b"]
            )

    one, other = (texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return stored(joined.mapInArrow(confirm, "a long, b long"), "confirmed")


def _features_of(shingle_words: int):
    """A function that turns batches of texts into minima, bands and sketches."""
    rng = np.random.default_rng(7)
    n = BANDS * ROWS
    factor = rng.integers(0, 2**63, (n, 1), np.uint64) * np.uint64(2) + np.uint64(1)
    shift = rng.integers(0, 2**63, (n, 1), np.uint64)
    weight = rng.integers(0, 2**63, (1, ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
    band = np.arange(BANDS, dtype=np.uint64)

    def minima(hashes: np.ndarray) -> np.ndarray:
        low = np.full(n, np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(hashes), 1024):
            low = np.minimum(low, (hashes[i : i + 1024] * factor + shift).min(axis=1))
        return low

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, contents, bands, sketches = [], [], [], []
            for text in batch.column(1):
                s = shingle_set(text.as_py(), shingle_words)
                counts.append(len(s))
                contents.append(xxh3_128_digest(s.tobytes()))
                low = mixed(minima(s))
                bands.append(mixed((low.reshape(BANDS, ROWS) * weight).sum(axis=1, dtype=np.uint64) + band))
                bits = np.stack([low >> np.uint64(62) & np.uint64(1), low >> np.uint64(63)]).astype(np.uint8)
                odd = np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
                sketches.append(np.packbits(np.append(bits, odd)).view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(contents, pa.binary()),
                    _lists(bands, BANDS),
                    _lists(sketches, 4 + PARITY_BITS // 64),
                ],
                ["doc_id", "n_shingles", "content", "bands", "sketch"],
            )

    return features


def _lists(rows: list[np.ndarray], width: int) -> pa.Array:
    """Rows of equal width as a column of arrays of signed numbers."""
    values = np.concatenate(rows).view(np.int64) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, width), pa.int32()), pa.array(values))
