"""Each corpus operator applied to its whole table, with the settings meant for production."""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetiq.llm.decontamination import contamination_digest
from kinetiq.llm.line_dedup import common_lines_digest
from kinetiq.llm.mixing import mixed_sources
from kinetiq.llm.near_duplicates import near_duplicates
from kinetiq.llm.nearest import best_matches, whole_vectors
from kinetiq.llm.repeated_passages import repeats_digest
from kinetiq.llm.site_quality import site_quality
from kinetiq.llm.storage import shared_folder, stored
from kinetiq.llm.token_files import encoded_digest, with_token_counts
from kinetiq.llm.token_alignment import aligned_tokens
from kinetiq.llm.toxicity import toxicity_verdicts
from kinetiq.llm.url_rules import given_rule, mined_rules, url_parts, url_tokens, url_verdicts
from kinetiq.llm.whitening import fit_whitening, whitened, whole_entries

LINE_BATCHES = 4
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
#: The source that crawls the open web; all others are curated.
WEB_SOURCE = "src0"
DOMAIN_WEIGHTS = {"web": 0.5, "curated": 0.5}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(folder: str | None, file: str = "byte_bpe_50k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of ``docs`` in the shared folder, and where each document lies in them.

    ``tokenizer_dir`` holds the tokenizer's file and defaults to the variable TOKENIZER_DIR.
    """
    return encoded_digest(docs, shared_folder(docs.sparkSession, "tokens"), _tokenizer(tokenizer_dir))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents."""
    return tokenized(_table(spark, folder, "documents"))


def mixed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with as many tokens from the open web as from curated sources.

    Within a domain, languages and sources keep their proportions. The budget is a fifth above
    the tokens there are, so that the smaller domain is repeated before the other is thinned out.
    Tokens are those of ``tokenized``, counted once and stored with the documents. ``domain``,
    ``epoch`` and ``n_tokens`` are added, in place of columns of these names.
    """
    counted = stored(with_token_counts(docs, _tokenizer(tokenizer_dir), "_counted"), "counted-documents")
    domain = F.when(F.col("source") == WEB_SOURCE, "web").otherwise("curated")
    levels = ["domain", "lang", "source"]
    mixed = mixed_sources(counted.withColumn("domain", domain), levels, {"domain": DOMAIN_WEIGHTS}, budget_share=1.2, tokens=F.col("_counted"))
    return mixed.drop("_counted")


def repeated_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The rows of ``mixed_documents`` with no other columns than those of ``docs``, whatever their names."""
    own = {c: f"_own_{c}" for c in docs.columns if c.lower() in ("domain", "epoch", "n_tokens")}
    mixed = mixed_documents(docs.withColumnsRenamed(own), tokenizer_dir)
    return mixed.select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])


def weighted_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on, and how often, for the target weights."""
    return mixed_documents(_table(spark, folder, "documents")).select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with that of its source and of the source's part in its language."""
    return site_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), ["source", "lang"])


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url allowed or blocked.

    What the given rules decide teaches the mined ones, which judge all other pages.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    host, path = url_parts()
    decided = pages.select(host.alias("host"), path.alias("path")).withColumn("given", given_rule(URL_RULES)).where("given is not null")
    labelled = decided.select(url_tokens().alias("tokens"), (F.col("given.verdict") == "block").alias("blocked"))
    return url_verdicts(pages, URL_RULES, mined_rules(labelled)).select("page_id", "host", "path", "rule", "verdict", "confidence")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat benchmark items, and how much of them."""
    return contamination_digest(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, among all vectors, of every hundredth one."""
    return best_matches(whole_vectors(_table(spark, folder, "embeddings")), "vec_id % 100 = 0")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    return toxicity_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because ten or more documents have them.

    The table's files arrive in up to ``LINE_BATCHES`` batches.
    """
    documents = _table(spark, folder, "documents")
    files = sorted(map(unquote, documents.inputFiles()))  # listed as urls, read as paths
    batches = [files[i::LINE_BATCHES] for i in range(min(LINE_BATCHES, len(files)))]
    return common_lines_digest([spark.read.schema(documents.schema).parquet(*batch) for batch in batches] or [documents])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-copied documents."""
    return near_duplicates(_table(spark, folder, "documents"))


def linked_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level BPE tokens of every document go together with those of the sentencepiece model."""
    return aligned_tokens(_table(spark, folder, "documents"), _tokenizer(tokenizer_dir), _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the sixteen main components of all, each with variance 1."""
    vectors = whole_entries(_table(spark, folder, "embeddings"))
    return whitened(vectors, fit_whitening(vectors))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that earlier ones have."""
    return repeats_digest(_table(spark, folder, "documents"))
