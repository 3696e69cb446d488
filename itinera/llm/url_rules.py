"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule is a host and a path prefix, and holds for the host's subdomains too.
Written with the host's labels reversed (``org.example/es/``), a rule covers one
interval of sorted keys, and two rules' intervals are either nested or apart.
A sweep over the sorted keys and interval ends counts how many rules are open.
The innermost open rule at a key is the last one that was opened at that depth,
which is the top of the stack of active rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.llm.ranges import range_of

#: Verdict for URLs that no rule fits.
DEFAULT_VERDICT = "allow"
#: Key ranges that are swept apart, and sampled keys per range that set their borders.
RANGES = 48
SAMPLE_PER_RANGE = 40
_HOST_END = "\x01"
_LAST = "\U0010ffff"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for a null url or one without ``://``."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.coalesce(lower, F.lit("")), "path": F.coalesce(path, F.lit(""))})


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit(_HOST_END), path)


def _borders(keys: DataFrame, ranges: int) -> tuple[list[str], list[int]]:
    """Borders from a small sample of keys, and how many tasks share each range.

    They only balance the work; every choice gives the same verdicts.
    """
    n = keys.count()
    sample = keys.sample(min(1.0, ranges * SAMPLE_PER_RANGE / max(n, 1)), seed=7)
    found = sorted(r.key for r in sample.select("key").collect())
    step = max(1, len(found) // ranges)
    quantiles = found[step::step]
    borders = sorted(set(quantiles))
    return borders, [1] + [quantiles.count(b) for b in borders]


def match_rules(urls: DataFrame, rules: DataFrame, ranges: int = RANGES) -> DataFrame:
    """The longest fitting rule of each distinct (host, path): columns host, path, rule, verdict."""
    rules = (
        rules.where("host is not null and path is not null")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))  # block beats allow
        .withColumn("key", _key(F.split("host", r"\."), F.col("path")))
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.slice(labels, i, F.size(labels)))
    points = (
        urls.select("host", "path").distinct().select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", _key(F.col("suffix"), F.col("path")).alias("key"))
    )
    borders, shares = _borders(points, ranges)
    share = F.element_at(F.array(*map(F.lit, shares)), F.col("range") + 1)
    points = points.withColumn("range", range_of(F.col("key"), borders)).select(
        "range", F.pmod(F.xxhash64("host", "path"), share).cast("int").alias("share"),
        "key", F.lit(2).alias("event"), F.lit(0).alias("step"), F.lit(0).alias("size"), "host", "path",
        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
    )
    # A rule is opened in every range that it reaches, at the range's start or its own.
    first, last = range_of(F.col("key"), borders), range_of(F.concat("key", F.lit(_LAST)), borders)
    spread = (
        rules.withColumns({"first": first, "last": last})
        .withColumn("range", F.explode(F.sequence("first", "last")))
        .withColumn("share", F.explode(F.sequence(F.lit(0), share - 1)))
    )
    opened = F.when(F.col("range") == F.col("first"), F.col("key")).otherwise("")
    ends = F.array(
        F.struct(opened.alias("key"), F.lit(1).alias("event"), F.lit(1).alias("step")),
        F.struct(F.concat("key", F.lit(_LAST)).alias("key"), F.lit(0).alias("event"), F.lit(-1).alias("step")),
    )
    events = spread.select("range", "share", F.explode(ends).alias("end"), F.length("key").alias("size"), "host", "path", "verdict").select(
        "range", F.col("share").cast("int").alias("share"), "end.*", "size", "host", "path", F.concat("host", "path").alias("rule"), "verdict"
    )
    swept = Window.partitionBy("range", "share").orderBy("key", "event", "size").rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("range", "share", "depth").orderBy("key", "event", "size").rowsBetween(Window.unboundedPreceding, 0)
    top = F.last(F.when(F.col("event") == 1, F.struct("size", "rule", "verdict")), ignorenulls=True).over(level)
    return (
        points.unionByName(events)
        .withColumn("depth", F.sum("step").over(swept))
        .withColumn("top", top)
        .where("event = 2 and depth > 0")
        .groupBy("host", "path")
        .agg(F.max("top").alias("top"))
        .select("host", "path", "top.rule", "top.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, ranges: int = RANGES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row by its ``url``.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``);
    rows with a null host or path are void, and of two rules for the same place
    the block holds. The longest fitting rule decides. Without one, ``rule`` is
    null and the verdict is ``DEFAULT_VERDICT``. Columns of these names are replaced.
    """
    located = with_host_and_path(pages.drop("host", "path", "rule", "verdict"))
    return located.join(match_rules(located, rules, ranges), ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(DEFAULT_VERDICT))
    )
