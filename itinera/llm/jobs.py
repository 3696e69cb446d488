"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from itinera.llm import (
    decontamination,
    fill_in_middle,
    language,
    licenses,
    personal_data,
    repeated_passages,
    secrets,
    simhash,
    tokens,
    url_rules,
)
from itinera.llm import near_duplicates as near

#: The crawl's URL rules: host, path prefix and verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the vocabulary in ``TOKENIZER_DIR``."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokens.token_digests(_table(spark, folder, "documents"), ranks)


def personal_data_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document."""
    return personal_data.personal_data_digests(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document."""
    return language.identify_languages(_table(spark, folder, "documents"))


def secret_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document."""
    return secrets.secret_digests(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Name the licence notices in every document."""
    return licenses.document_licenses(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page by the crawl's rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents."""
    return near.near_duplicates(_table(spark, folder, "documents"))


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that an earlier document has from every document."""
    return repeated_passages.passage_digests(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with nearly equal SimHash fingerprints."""
    return simhash.near_copies(_table(spark, folder, "documents"))


def rearranged_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for fill-in-the-middle training."""
    return fill_in_middle.rearranged_digests(_table(spark, folder, "documents"))
