"""Document fingerprints by consistent weighted sampling.

A text is a bag of words with their counts as weights. For each of ``SAMPLES``
samples, every word gets gamma-distributed numbers seeded by the word and the
sample, and the word with the smallest value is drawn together with a level that
depends on its weight. Two texts draw the same (word, level) with a probability
equal to their generalised Jaccard similarity, the sum of smaller over the sum
of larger weights.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A likeness near 0.5 then has a standard error of 0.044.
SAMPLES = 128
#: Samples drawn per row. The JVM compiles an aggregation of a few, but interprets one of all samples.
SAMPLES_AT_ONCE = 4
#: In a text of n words, the least value of a sample is almost surely below CERTAIN / n: all others are
#: above it with a probability of 1e-7. Words that can't fall below are left out before any logarithm.
CERTAIN = 16.0
_WORDS = r"[\x20\x09-\x0D]+"
#: Hexadecimal digits that a drawn (word, level) leaves in the fingerprint.
_DIGITS = 4


def _uniform(bits: Column, shift: int, width: int) -> Column:
    part = F.shiftrightunsigned(bits, shift) if shift else bits
    if shift + width < 64:
        part = part.bitwiseAND(F.lit(2**width - 1))
    return (part + F.lit(0.5)) * F.lit(2.0**-width)


def _draw(sample: int) -> Column:
    """One word's value in a sample above 16 bits of its (word, level): the least one wins.

    Null for a word whose value is certain to exceed ``limit``. ``seed`` joins
    the word with the number of the row's first sample.
    """
    a, b = (F.xxhash64(F.col("seed").bitwiseXOR(F.lit(2 * sample + k))) for k in (0, 1))
    # Minus the logarithms of these products follow the gamma distribution with shape 2.
    r, c, beta = _uniform(a, 0, 24) * _uniform(a, 24, 24), _uniform(b, 0, 32) * _uniform(b, 32, 32), _uniform(a, 48, 16)
    level = F.when(F.col("n") == 1, F.lit(0).cast("long")).otherwise(F.floor(beta - F.log("n") / F.log(r)))
    value = F.log(-F.log(c)) + F.log(r) * (level + F.lit(1.0) - beta)
    drawn = F.col("word").bitwiseXOR(level).bitwiseAND(F.lit(2 ** (4 * _DIGITS) - 1))
    packed = F.shiftleft(((value + F.lit(128.0)) * F.lit(2.0**38)).cast("long"), 4 * _DIGITS).bitwiseOR(drawn)
    # exp(value) is at least (1 - c) * r / n.
    return F.when((F.lit(1.0) - c) * r <= F.col("limit"), packed)


def fingerprint_texts(texts: DataFrame, key: str, columns: list[str], samples: int = SAMPLES) -> DataFrame:
    """Per ``key``, the binary fingerprints of the text ``columns``, under their names.

    Texts with equal bags of words have equal fingerprints. Rows with the same
    key count as one text per column. A text without words has a null
    fingerprint, and a key without any word has no row. Texts of one row share
    the draws of the words that they have equally often.
    """
    versions = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.split(c, _WORDS).alias("words")) for i, c in enumerate(columns)]))
    lists = texts.select(key, versions.alias("version")).select(key, "version.*", F.size("version.words").alias("total"))
    words = lists.select(key, "column", "total", F.explode("words").alias("word")).where("word <> ''")
    counts = [F.count_if(F.col("column") == i).alias(f"n{i}") for i in range(len(columns))]
    counted = words.groupBy(key, F.xxhash64("word").alias("word")).agg(*counts, F.min("total").alias("total"))
    weighted = counted.withColumn("n", F.explode(F.array_distinct(F.array(*[f"n{i}" for i in range(len(columns))])))).where("n > 0")
    owners = reduce(Column.bitwiseOR, [F.when(F.col(f"n{i}") == F.col("n"), 1 << i).otherwise(0) for i in range(len(columns))])
    limit = F.lit(CERTAIN) * F.col("n") / F.col("total")
    parts = F.explode(F.array(*map(F.lit, range(-(-samples // SAMPLES_AT_ONCE)))))
    rows = weighted.select(key, "word", "n", owners.alias("owners"), limit.alias("limit"), parts.alias("part"))
    seeded = rows.withColumn("seed", F.col("word").bitwiseXOR(F.shiftleft(F.col("part").cast("long"), 40)))
    least = seeded.groupBy(key, "part", "owners").agg(*[F.min(_draw(i)).alias(f"s{i}") for i in range(SAMPLES_AT_ONCE)])

    def digits(column: int) -> Column:
        own = [F.min(F.when(F.col("owners").bitwiseAND(1 << column) > 0, F.col(f"s{i}"))) for i in range(SAMPLES_AT_ONCE)]
        return F.when(F.bool_or(F.col("owners").bitwiseAND(1 << column) > 0), F.concat(*[F.lpad(F.hex(F.coalesce(s, F.lit(0)).bitwiseAND(F.lit(2 ** (4 * _DIGITS) - 1))), _DIGITS, "0") for s in own]))

    joined = least.groupBy(key, "part").agg(*[digits(i).alias(f"d{i}") for i in range(len(columns))])
    ordered = joined.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("part", *[f"d{i}" for i in range(len(columns))]))).alias("parts"))
    whole = [F.left(F.concat_ws("", f"parts.d{i}"), F.lit(samples * _DIGITS)) for i in range(len(columns))]
    return ordered.select(key, *[F.when(w != "", F.unhex(w)).alias(c) for w, c in zip(whole, columns, strict=True)])


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text; empty for a text without words."""
    return F.lower(F.coalesce(F.hex(fingerprint), F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints as text; 1 for two texts without words and 0 if only one has none."""
    samples = [F.regexp_extract_all(f, F.lit(f"[0-9a-f]{{{_DIGITS}}}"), F.lit(0)) for f in (a, b)]
    same = F.size(F.filter(F.zip_with(*samples, lambda x, y: x == y), lambda equal: equal))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(same * F.lit(float(_DIGITS)) / F.length(a))
