"""Quality of documents, judged by their text and by the sites that they come from."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinetiq.llm.storage import stored

FIT_ROWS = 50_000
_ALPHA = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_UPPER = bytes(range(65, 91))


def text_features(text: bytes | None) -> list[float]:
    """Length, variety, word length, and the shares of letters, capitals, repeats and odd words."""
    if not text or not (words := text.split()):
        return [0.0] * 8
    n, size = len(words), len(text)
    plain = sum(map(bytes.isalpha, words))
    return [
        float(np.log(n)),
        len(set(words)) / n,
        (size - n) / n,
        (size - len(text.translate(None, _ALPHA))) / size,
        (size - len(text.translate(None, _UPPER))) / size,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        plain / n,
        len(set(words[-100:])) / min(n, 100),
    ]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at = None
    for batch in batches:
        at = batch.schema.get_field_index("text") if at is None else at
        found = pa.array([text_features(t.as_py()) for t in batch.column(at)], pa.list_(pa.float64()))
        yield batch.set_column(at, "text", found)


def site_quality(docs: DataFrame, labels: DataFrame, levels: Sequence[str], *, fit_rows: int = FIT_ROWS, threshold: float = 0.5) -> DataFrame:
    """The chance that each document is good, from its text and its place in a tree of sites.

    ``docs`` needs ``doc_id``, ``text`` and the columns ``levels``, from hosts down to paths;
    ``labels`` needs ``doc_id`` and ``quality`` (0 or 1; null rows don't count), of which at most
    ``fit_rows`` are used, those with the lowest hash of their id. Returns one row per document:
    ``doc_id``, ``levels``, ``text_quality``, ``site_quality``, ``quality`` and ``kept``.

    A random forest judges each text. A site's documents then give evidence on the site: its mean
    quality is shrunk towards that of the level above, the more the fewer documents it has. How
    strongly is estimated from how much sites differ (empirical Bayes). Last, a document's odds are
    raised or lowered as its site's odds differ from the whole corpus.

    Without labels of both kinds every text has even odds. Null texts are judged as empty ones, null
    levels are a site of their own.
    """
    keys = [f"_{x}" for x in levels]
    rows = docs.select("doc_id", *levels, F.col("text").cast("binary").alias("text"))
    schema = rows.withColumn("text", F.array(F.lit(0.0))).schema
    measured = stored(rows.mapInArrow(_features, schema), "text-features").withColumn("features", array_to_vector("text")).drop("text")
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", (F.col("quality") > 0).cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    known = measured.join(F.broadcast(chosen), "doc_id")  # fit_rows ids at most
    if known.select("label").distinct().count() == 2:
        model = RandomForestClassifier(numTrees=30, maxDepth=7, seed=1, subsamplingRate=0.7).fit(known)
        chance = vector_to_array(F.col("probability"))[1]
        judged = model.transform(measured).withColumn("text_quality", F.greatest(F.lit(0.01), F.least(F.lit(0.99), chance)))
    else:
        judged = measured.withColumn("text_quality", F.lit(0.5))
    judged = judged.withColumns({key: F.coalesce(F.concat(F.lit("="), F.col(x).cast("string")), F.lit("")) for key, x in zip(keys, levels, strict=True)})
    judged = judged.select("doc_id", *levels, *keys, "text_quality")

    sums = stored(judged.groupBy(*keys).agg(F.sum("text_quality").alias("good"), F.count("*").alias("n")), "sites")
    overall = (sums.agg(F.sum("good") / F.sum("n")).first()[0]) or 0.5
    above = None
    for depth in range(1, len(keys) + 1):
        sites = sums.groupBy(*keys[:depth]).agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
        sites = sites.join(above, keys[: depth - 1]) if above is not None else sites.withColumn("site_quality", F.lit(overall))
        strength = _prior_strength(sites)
        sites = sites.withColumn("site_quality", (F.col("good") + strength * F.col("site_quality")) / (F.col("n") + strength))
        above = sites.select(*keys[:depth], "site_quality")
    found = judged.join(above, keys)
    odds = _log_odds(F.col("text_quality")) + _log_odds(F.col("site_quality")) - _log_odds(F.lit(overall))
    found = found.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return found.select("doc_id", *levels, "text_quality", "site_quality", "quality", (F.col("quality") >= threshold).alias("kept"))


def _prior_strength(sites: DataFrame) -> float:
    """How many documents the level above counts as: few if sites differ by more than chance."""
    mean = F.col("good") / F.col("n")
    row = sites.where("n > 1").agg(
        F.avg((mean - F.col("site_quality")) ** 2), F.avg(F.col("site_quality") * (1 - F.col("site_quality")) / F.col("n")), F.avg(F.col("site_quality") * (1 - F.col("site_quality")))
    ).first()
    if row[0] is None or row[0] <= row[1]:
        return 10_000.0
    return min(10_000.0, max(1.0, row[2] / (row[0] - row[1]) - 1))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))
