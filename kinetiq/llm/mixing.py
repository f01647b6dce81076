"""Choose documents so that their sources meet target weights within a token budget."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinetiq.llm.storage import stored

BUCKET_DOCS = 10_000


def estimated_tokens() -> Column:
    """A quarter of the text's bytes, and one for its end."""
    return F.ceil(F.octet_length(F.coalesce("text", F.lit(""))) / 4).cast("long") + 1


def branch_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float, max_epochs: float
) -> DataFrame:
    """Tokens to take from each leaf of a tree of sources.

    ``leaves`` has the columns ``levels`` from the root down, and ``tokens``. Each branch shares its
    budget among its children by weight: the one in ``weights[level][value]``, else the child's
    tokens. What a child can't fill with ``max_epochs`` of its documents goes to its siblings, and
    only what all of them can't fill goes up to those of their parent. Adds ``budget``.
    """
    shared = leaves.select(*levels, "tokens").withColumn("room", F.col("tokens") * float(max_epochs))
    above = None
    for depth, level in enumerate(levels, 1):
        branch, parent = list(levels[:depth]), list(levels[: depth - 1])
        given = weights.get(level)
        weight = F.col("tokens").cast("double")
        if given:
            weight = F.coalesce(F.create_map(*(F.lit(x) for pair in given.items() for x in pair))[F.col(level)].cast("double"), weight)
        nodes = shared.groupBy(*branch).agg(F.sum("tokens").alias("tokens"), F.sum("room").alias("room")).withColumn("weight", weight)
        nodes = nodes.join(above, parent) if parent else nodes.withColumn("above", F.lit(float(budget)))
        order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), level)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        # the share per weight if all smaller children are full; the largest of these holds for all
        nodes = nodes.withColumn("share", (F.col("above") - before) / after)
        share = F.max("share").over(Window.partitionBy(*parent))
        above = nodes.withColumn("above", F.least("room", share * F.col("weight"))).select(*branch, "above")
    return leaves.join(above.withColumnRenamed("above", "budget"), list(levels))


def mixed_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    *,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """``docs`` repeated or thinned out so that each source gets its share of the token budget.

    The budget is ``budget_share`` times the tokens of all documents and is shared by
    ``branch_budgets`` over the tree that the columns ``levels`` span; nulls there are a value of
    their own. A leaf gives all its documents as often as its budget holds them, and then those
    first in an order that ``seed`` and the epoch shuffle, as long as their tokens fit. All columns
    stay, and ``epoch`` from 0 and ``n_tokens`` are added, in place of columns of these names. Equal rows are taken as one after the
    other. Null texts count as empty. ``tokens`` gives each document's tokens; without it they are
    estimated from its bytes, which favours some languages over others. Weights must be positive; an empty table gives no rows.

    A leaf of any size is spread over buckets of about 10,000 documents. Only the bucket in which
    its budget ends is sorted.
    """
    keys = [f"_{x}" for x in levels]
    rows = docs.withColumn("n_tokens", estimated_tokens() if tokens is None else tokens).drop("epoch")
    columns = [c for c in rows.columns if c.lower() != "n_tokens"]
    # marked, so that null is a value apart from the empty one
    rows = rows.withColumns({key: F.coalesce(F.concat(F.lit("="), F.col(x).cast("string")), F.lit("")) for key, x in zip(keys, levels, strict=True)})
    leaves = stored(rows.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    given = {f"_{level}": {f"={value}": weight for value, weight in values.items()} for level, values in weights.items()}
    plan = branch_budgets(leaves, keys, given, total * budget_share, max_epochs)
    plan = stored(plan, "budgets").select(
        *keys,
        F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("_epochs"),
        F.greatest(F.lit(1), F.ceil(F.col("n_docs") / BUCKET_DOCS)).alias("_buckets"),
        "budget",
        "tokens",
    ).withColumn("_rest", F.col("budget") - F.col("_epochs") * F.col("tokens")).drop("budget", "tokens")

    place = F.xxhash64(F.lit(seed), "_epochs", "doc_id", "text")
    rows = rows.join(plan, keys).withColumn("_place", place)
    rows = rows.withColumn("_bucket", F.floor((F.col("_place") / 2.0**64 + 0.5) * F.col("_buckets")))
    sums = rows.groupBy(*keys, "_bucket").agg(F.sum("n_tokens").alias("_sum"))
    ends = sums.withColumn("_end", F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_bucket"))).drop("_sum")
    starts = ends.join(sums, [*keys, "_bucket"]).withColumn("_start", F.col("_end") - F.col("_sum")).drop("_sum")
    rows = rows.join(stored(starts, "buckets"), [*keys, "_bucket"])

    cut = (F.col("_start") < F.col("_rest")) & (F.col("_end") > F.col("_rest"))
    order = Window.partitionBy(*keys, "_bucket").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    last = rows.where(cut).withColumn("_in", (F.col("_start") + F.sum("n_tokens").over(order) <= F.col("_rest")).cast("int"))
    others = rows.where(~cut).withColumn("_in", (F.col("_end") <= F.col("_rest")).cast("int"))
    taken = others.unionByName(last).withColumn("_times", F.col("_epochs") + F.col("_in")).where("_times > 0")
    return taken.select(*columns, "n_tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_times") - 1)).alias("epoch"))
