"""Prepare a text corpus: keep documents in a known language, once, without benchmark text or secrets, and tokenize them.

``run(spark, folder)`` reads ``documents`` (and ``benchmark``) in a folder of
Parquet tables. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm import decontamination, language, near_duplicates, secrets, tokens
from itinera.session import work_dir

MASK = "<secret>"
#: Languages to keep, as named in ``lang``; None keeps every language that the corpus has labels for.
LANGUAGES: tuple[str, ...] | None = None
#: Shorter benchmark items, such as "Yes", also occur in documents that never saw the benchmark.
MIN_ITEM_CHARS = 30


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents predicted to be in one of ``LANGUAGES``, and fill in missing labels.

    Null texts and those without a letter go. Without any label nothing can be
    predicted, and all texts with a letter stay.
    """
    prototypes = language.learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language.predict(docs, prototypes)
    wanted = F.col("lang_pred").isin(*LANGUAGES) if LANGUAGES else F.col("lang_pred") != language.UNDETERMINED
    return judged.where(wanted).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a number per row, and the texts alone with that number as their id.

    Ids can repeat with different texts, so rows are judged by number. Numbers
    are the same whenever the same stored table is read.
    """
    rows = docs.withColumn("row_number", F.monotonically_increasing_id())
    return rows, rows.select(F.col("row_number").alias("doc_id"), "text")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select(F.col("doc_id").alias("row_number")), "row_number", "left_anti").drop("row_number")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the first in the table."""
    rows, texts = _numbered(docs)
    return _without(rows, near_duplicates.near_duplicates(texts).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item of ``MIN_ITEM_CHARS`` characters or more."""
    rows, texts = _numbered(docs)
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where(F.length("text") >= MIN_ITEM_CHARS)
    return _without(rows, decontamination.contaminated(texts, items).select("doc_id").distinct())


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows."""
    found = secrets.find_secrets(docs, secrets.train(docs))
    masked = found.withColumn("text", secrets.mask_spans(F.col("text"), F.col("spans"), MASK))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each text, with the vocabulary in ``TOKENIZER_DIR``."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokens.encode(docs.select("doc_id", "lang", "source", "text"), ranks).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, base = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
