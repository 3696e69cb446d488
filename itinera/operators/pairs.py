"""Co-travel operators: passenger pairs on shared flights and what is built on them.

Core shape (shared by every pair operator):

1. **Pre-aggregate** bookings to one row per (flight, passenger) with its row
   count ``w``. Repeated rows, and the placeholder passenger who sits on one
   flight many times, collapse map-side before anything is shuffled; a pair's
   count on a flight is then ``w1 * w2``, exactly the number of row pairs.
2. **Self-join on the flight** with ``p1 < p2``: an equi-join, each unordered
   pair once. A flight with m distinct passengers yields m(m-1)/2 pair rows,
   work that is inherent to the question, so it is spread out: flights with
   more than ``hot_group_size`` passengers are *salted*. The left side takes
   salt ``hash(passenger) mod s`` and the right side is replicated over the s
   salts, so each pair still meets exactly once while one flight's pair work
   splits into s tasks. The hot-flight list comes from a partial aggregate of
   the per-flight sizes; nothing is collected to the driver. Ordinary flights
   keep a plain self-join whose sides share one shuffle.
3. **Aggregate by pair** where the pair rows arise. Most pairs share one flight
   only, so shuffling pair rows would move many times the input. Instead each
   passenger of a flight is sent the list of the flight's other passengers that
   come later in one common order, four bytes a name or so. All of a pair's
   flights meet at its earlier passenger, and are counted there without another
   shuffle. Only queries that return the pair rows themselves join them as in 2.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.columns import year_of
from itinera.operators.quality import flights_in_range

HOT_GROUP_SIZE = 1000

PAIR_COLUMNS = ["passenger_1_id", "passenger_2_id"]


def flight_weights(
    bookings: DataFrame,
    group_keys: list[str] | None = None,
    extra_aggs: list[Column] | None = None,
    key_exprs: list[Column] | None = None,
) -> DataFrame:
    """One row per (group keys, passenger) with ``w`` = its booking rows.

    ``group_keys`` default to ``["flight_id"]``; ``key_exprs`` may add derived
    grouping columns (e.g. the year). Rows with a null passenger or flight id
    never pair and are dropped here.
    """
    keys = [F.col(k) for k in (group_keys or ["flight_id"])] + list(key_exprs or [])
    return (
        bookings.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull())
        .groupBy(*keys, F.col("passenger_id"))
        .agg(F.count(F.lit(1)).alias("w"), *(extra_aggs or []))
    )


def _pair_join(left_src: DataFrame, right_src: DataFrame, group_keys: list[str], carry: list[str],
               left_salt: Column | None = None, right_salt: Column | None = None) -> DataFrame:
    def side(df: DataFrame, suffix: str, salt: Column | None) -> DataFrame:
        cols = [F.col(k) for k in group_keys]
        cols += [F.col("passenger_id").alias(f"passenger_{suffix}_id"), F.col("w").alias(f"w{suffix}")]
        cols += [F.col(c).alias(f"{c}_{suffix}") for c in carry]
        if salt is not None:
            cols.append(salt.alias("salt"))
        return df.select(*cols)

    keys = group_keys + (["salt"] if left_salt is not None else [])
    joined = side(left_src, "1", left_salt).join(side(right_src, "2", right_salt), keys)
    return joined.where(F.col("passenger_1_id") < F.col("passenger_2_id")).select(
        *group_keys,
        "passenger_1_id",
        "passenger_2_id",
        (F.col("w1") * F.col("w2")).alias("w"),
        *[f"{c}_{s}" for c in carry for s in ("1", "2")],
    )


def hot_groups(rows: DataFrame, group_keys: list[str], hot_group_size: int) -> DataFrame:
    """Groups with more than ``hot_group_size`` passengers and their salt count.

    Estimated with a HyperLogLog sketch per group straight from the input: the
    partial aggregation ships one small sketch per group, not one row per
    (group, passenger). Distinct passengers, not rows, decide the split: a
    group whose rows are mostly one repeated placeholder passenger has few
    pairs and must not be replicated many times. The estimate only chooses how
    finely a group is split; the pairs are exact whatever the salt count.
    """
    return (
        rows.where(F.col("passenger_id").isNotNull())
        .groupBy(*group_keys)
        .agg(F.approx_count_distinct("passenger_id", 0.05).alias("m"))
        .where(F.col("m") > hot_group_size)
        .select(*group_keys, F.ceil(F.col("m") / F.lit(hot_group_size)).cast("int").alias("n_salts"))
    )


def weighted_pair_rows(
    weights: DataFrame,
    group_keys: list[str],
    carry: list[str] | None = None,
    hot_group_size: int | None = HOT_GROUP_SIZE,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``weights`` to itself within each group, one row per pair and group.

    Output: group keys, ``passenger_1_id < passenger_2_id``, ``w`` = the product
    of the two weights, and each ``carry`` column as ``<name>_1``/``<name>_2``.

    Groups with at most ``hot_group_size`` passengers - all ordinary flights -
    take a plain self-join whose two sides share one shuffle. Larger groups
    (``hot``, by default estimated from ``weights``; adaptive execution
    broadcasts the list when its measured size is small and falls back to a
    shuffle join otherwise) are joined on (group, salt) with about
    ``size / hot_group_size`` salts, so each task builds at most about
    ``hot_group_size`` x ``size`` pair rows of one hot group. The salt count
    is attached with a left join and the two kinds of group are split by a
    filter, so both paths read the same weights.
    """
    carry = carry or []
    if not hot_group_size:
        return _pair_join(weights, weights, group_keys, carry)
    if hot is None:
        hot = hot_groups(weights, group_keys, hot_group_size)
    tagged = weights.join(hot, group_keys, "left")
    # The self-join multiplies rows (m passengers give m(m-1)/2 pairs), so its
    # input keeps the session's full partition count rather than being
    # coalesced by its own small size; hot groups are salted, so no partition
    # holds more than HOT_GROUP_SIZE passengers of one group. The slot is a key
    # of its own: by the group keys alone the rows can already be partitioned
    # (by a shuffled join with the hot list), and the exchange would be left out.
    n_parts = int(weights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = F.pmod(F.xxhash64(*group_keys), F.lit(n_parts))
    ordinary = tagged.where(F.col("n_salts").isNull()).withColumn("slot", slot).repartition(n_parts, *group_keys, "slot")
    in_hot = tagged.where(F.col("n_salts").isNotNull())
    plain = _pair_join(ordinary, ordinary, [*group_keys, "slot"], carry).drop("slot")
    salted = _pair_join(
        in_hot,
        in_hot,
        group_keys,
        carry,
        left_salt=F.pmod(F.xxhash64("passenger_id"), F.col("n_salts")).cast("int"),
        right_salt=F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)),
    )
    return plain.unionByName(salted)


def pair_totals(
    weights: DataFrame,
    aggs: list[Column],
    group_keys: list[str] | None = None,
    by: list[str] | None = None,
    carry: list[str] | None = None,
    hot_group_size: int | None = HOT_GROUP_SIZE,
) -> DataFrame:
    """Aggregate the rows of ``weighted_pair_rows`` by pair, and by the group keys named in ``by``.

    ``aggs`` see ``w``, the product of the two weights, and each ``carry`` column
    as ``<name>_1``/``<name>_2``. Which of the two passengers is 1 is the same on
    all flights, but need not be the one with the smaller id; ``one`` and ``other``
    are their ids.

    Passengers are put in one order by a hash of their id, their ``slot``. Groups
    above ``hot_group_size`` passengers are cut into lists by ranges of slots, so
    no list is long and a passenger of one list comes before all of the next.
    """
    keys, by, carry = group_keys or ["flight_id"], by or [], carry or []
    n_parts = int(weights.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = weights.withColumn("slot", F.shiftrightunsigned(F.xxhash64("passenger_id"), 34)).repartition(n_parts, *keys)
    if hot_group_size:
        # This count asks for every column, so both sides read the one shuffle behind the weights.
        present = reduce(or_, [F.col(c).isNotNull() for c in carry], F.col("w") > 0)
        sizes = weights.groupBy(*keys).agg(F.count(F.when(present, 1)).alias("size"))
        rows = rows.join(sizes, keys).withColumn("n_lists", F.ceil(F.col("size") / hot_group_size)).drop("size")
    else:
        rows = rows.withColumn("n_lists", F.lit(1))
    rows = rows.withColumn("list", F.shiftright(F.col("slot") * F.col("n_lists"), 30))

    # Ids travel as two halves: the upper ones of a list are mostly equal and compress to almost nothing.
    upper, lower = F.shiftright("passenger_id", 32).cast("int"), (F.col("passenger_id").bitwiseAND(0xFFFFFFFF) - 2**31).cast("int")
    fields = ["upper", "lower", "w", *carry]
    entry = F.struct("slot", upper.alias("upper"), lower.alias("lower"), "w", *carry)
    lists = (
        rows.groupBy(*keys, "list", "n_lists")
        .agg(F.sort_array(F.collect_list(entry)).alias("all"))
        .select(*keys, "list", "n_lists", F.col("all.slot").alias("slots"), *[F.col(f"all.{f}").alias(f"all_{f}") for f in fields])
    )

    def sent(lists: DataFrame, later: Callable[[str], Column]) -> DataFrame:
        each = lists.select("*", F.posexplode("slots").alias("place", "slot"))
        return each.select(*by, "slot", *[F.get(f"all_{f}", "place").alias(f) for f in fields], *[later(f).alias(f"later_{f}") for f in fields])

    links = sent(lists, lambda f: F.slice(f"all_{f}", F.col("place") + 2, F.size("slots")))
    if hot_group_size:
        cut = lists.where("n_lists > 1")
        others = cut.select(*keys, F.col("list").alias("later_list"), *[F.col(f"all_{f}").alias(f"next_{f}") for f in fields])
        met = cut.join(others, keys).where("later_list > list").repartition(n_parts, *keys, "list", "later_list")
        links = links.unionByName(sent(met, lambda f: F.col(f"next_{f}")))

    def passenger(upper: Column, lower: Column) -> Column:
        return F.shiftleft(upper.cast("long"), 32) + lower + F.lit(2**31)

    each = links.repartition(n_parts, "slot").select("*", F.posexplode("later_lower").alias("place", "other_lower"))
    pair_rows = each.select(
        *by,
        "slot",
        passenger(F.col("upper"), F.col("lower")).alias("one"),
        passenger(F.get("later_upper", "place"), F.col("other_lower")).alias("other"),
        (F.col("w") * F.get("later_w", "place")).alias("w"),
        *[c for name in carry for c in (F.col(name).alias(f"{name}_1"), F.get(f"later_{name}", "place").alias(f"{name}_2"))],
    )
    totals = pair_rows.groupBy(*by, "slot", "one", "other").agg(*aggs)
    low, high = F.least("one", "other").alias(PAIR_COLUMNS[0]), F.greatest("one", "other").alias(PAIR_COLUMNS[1])
    return totals.select(*by, low, high, *totals.columns[len(by) + 3 :])


def _flight_hot_list(bookings: DataFrame, hot_group_size: int | None) -> DataFrame | None:
    """Hot flights estimated straight from the bookings (one sketch per flight)."""
    if not hot_group_size:
        return None
    return hot_groups(bookings.where(F.col("flight_id").isNotNull()), ["flight_id"], hot_group_size)


def _ordered(pairs: DataFrame, measure: str = "n_together") -> DataFrame:
    return pairs.orderBy(F.desc(measure), F.asc("passenger_1_id"), F.asc("passenger_2_id"))


# ------------------------------------------------------------------ queries


def co_passenger_pairs(bookings: DataFrame, hot_group_size: int | None = HOT_GROUP_SIZE) -> DataFrame:
    """Every pairing of two booking rows of distinct passengers on one flight.

    Passengers listed m and n times on a flight give m*n identical rows; these
    are regenerated from the weights so the join itself stays one row per
    (flight, passenger pair).
    """
    hot = _flight_hot_list(bookings, hot_group_size)
    rows = weighted_pair_rows(flight_weights(bookings), ["flight_id"], hot_group_size=hot_group_size, hot=hot)
    return rows.select(
        "passenger_1_id",
        "passenger_2_id",
        "flight_id",
        F.explode(F.array_repeat(F.lit(0), F.col("w").cast("int"))).alias("_copy"),
    ).drop("_copy")


CO_PASSENGER_PAIRS_SQL = """
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id, a.flight_id
FROM flight_bookings a JOIN flight_bookings b
  ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
"""


def pair_counts(bookings: DataFrame, hot_group_size: int | None = HOT_GROUP_SIZE) -> DataFrame:
    """Shared-flight count of every pair of distinct passengers, no threshold."""
    return pair_totals(flight_weights(bookings), [F.sum("w").alias("n_together")], hot_group_size=hot_group_size)


def ranked_pair_counts(bookings: DataFrame) -> DataFrame:
    """Every pair's shared-flight count, largest first, then by ids."""
    return _ordered(pair_counts(bookings))


PAIR_COUNTS_SQL = """
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id, COUNT(*) AS n_together
FROM flight_bookings a JOIN flight_bookings b
  ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2
"""


def frequent_pairs(bookings: DataFrame, at_least: int) -> DataFrame:
    """Pairs with ``at_least`` shared flights or more, in no order.

    The few pairs that are left are shuffled once more. A sort reads its input
    twice to find its ranges, and then reads this shuffle twice instead of
    counting all pairs again.
    """
    return pair_counts(bookings).where(F.col("n_together") >= at_least).repartition(*PAIR_COLUMNS)


def flown_together(bookings: DataFrame, more_than: int = 3) -> DataFrame:
    """Pairs with strictly more than ``more_than`` shared flights, largest first."""
    return _ordered(frequent_pairs(bookings, more_than + 1))


FLOWN_TOGETHER_SQL = PAIR_COUNTS_SQL.strip() + "\nHAVING COUNT(*) > 3 ORDER BY 3 DESC, 1, 2"


def flown_together_in_range(
    bookings: DataFrame,
    at_least: int = 5,
    start: dt.date = dt.date(2017, 1, 1),
    end: dt.date = dt.date(2017, 12, 31),
) -> DataFrame:
    """Pairs with at least ``at_least`` shared flights dated in ``[start, end]``.

    The date filter runs before pairing (and reaches the scan); ``date_from``
    and ``date_to`` echo the bounds as ``yyyy-MM-dd`` text.
    """
    counts = frequent_pairs(flights_in_range(bookings, start, end), at_least)
    return _ordered(
        counts.select(
            *PAIR_COLUMNS,
            "n_together",
            F.lit(start.isoformat()).alias("date_from"),
            F.lit(end.isoformat()).alias("date_to"),
        )
    )


FLOWN_TOGETHER_IN_RANGE_SQL = """
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id, COUNT(*) AS n_together,
       '2017-01-01' AS date_from, '2017-12-31' AS date_to
FROM flight_bookings a JOIN flight_bookings b
  ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
WHERE a.flight_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
  AND b.flight_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
GROUP BY 1, 2 HAVING COUNT(*) >= 5 ORDER BY 3 DESC, 1, 2
"""


def flown_together_by_year(bookings: DataFrame, at_least: int = 5) -> DataFrame:
    """Pairs with at least ``at_least`` shared flights within one calendar year."""
    dated = bookings.where(F.col("flight_date").isNotNull())
    weights = flight_weights(dated, ["flight_id"], key_exprs=[year_of("flight_date").alias("year")])
    counts = pair_totals(weights, [F.sum("w").alias("n_together")], ["flight_id", "year"], by=["year"])
    return counts.where(F.col("n_together") >= at_least)


FLOWN_TOGETHER_BY_YEAR_SQL = """
SELECT CAST(year(a.flight_date) AS INTEGER) AS year, a.passenger_id AS passenger_1_id,
       b.passenger_id AS passenger_2_id, COUNT(*) AS n_together
FROM flight_bookings a JOIN flight_bookings b
  ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
 AND year(a.flight_date) = year(b.flight_date)
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 5
"""


def pair_shared_span(bookings: DataFrame, more_than: int = 3) -> DataFrame:
    """Pairs with more than ``more_than`` shared flights and the first and last
    date among both passengers' rows on those flights."""
    weights = flight_weights(
        bookings, extra_aggs=[F.min("flight_date").alias("d_min"), F.max("flight_date").alias("d_max")]
    )
    aggs = [
        F.sum("w").alias("n_together"),
        F.min(F.least("d_min_1", "d_min_2")).alias("first_shared"),
        F.max(F.greatest("d_max_1", "d_max_2")).alias("last_shared"),
    ]
    return pair_totals(weights, aggs, carry=["d_min", "d_max"]).where(F.col("n_together") > more_than)


PAIR_SHARED_SPAN_SQL = """
SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id, COUNT(*) AS n_together,
       LEAST(MIN(a.flight_date), MIN(b.flight_date)) AS first_shared,
       GREATEST(MAX(a.flight_date), MAX(b.flight_date)) AS last_shared
FROM flight_bookings a JOIN flight_bookings b
  ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
GROUP BY 1, 2 HAVING COUNT(*) > 3
"""


def _both_directions(pairs: DataFrame) -> DataFrame:
    """Each unordered pair as two rows (passenger_id, companion_id, n_together)."""
    return pairs.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("passenger_1_id").alias("passenger_id"), F.col("passenger_2_id").alias("companion_id")
                ),
                F.struct(
                    F.col("passenger_2_id").alias("passenger_id"), F.col("passenger_1_id").alias("companion_id")
                ),
            )
        ).alias("p"),
        "n_together",
    ).select("p.passenger_id", "p.companion_id", "n_together")


def companion_counts(bookings: DataFrame, close_more_than: int = 3) -> DataFrame:
    """Per passenger: companions of any kind and those sharing more than
    ``close_more_than`` flights."""
    return (
        _both_directions(pair_counts(bookings))
        .groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).alias("n_companions"),
            F.count(F.when(F.col("n_together") > close_more_than, F.lit(1))).alias("n_close"),
        )
    )


COMPANION_COUNTS_SQL = """
WITH p AS (""" + PAIR_COUNTS_SQL + """),
d AS (SELECT passenger_1_id AS passenger_id, n_together FROM p
      UNION ALL SELECT passenger_2_id, n_together FROM p)
SELECT passenger_id, COUNT(*) AS n_companions, COUNT(*) FILTER (WHERE n_together > 3) AS n_close
FROM d GROUP BY passenger_id
"""


def top_companions(bookings: DataFrame, k: int = 3) -> DataFrame:
    """Each passenger's ``k`` most frequent co-travellers (ties: smaller id).

    The ``row_number() <= k`` filter is planned with a partial group limit
    before the shuffle, so a passenger with very many companions forwards at
    most k rows per map task.
    """
    both = _both_directions(pair_counts(bookings))
    w = Window.partitionBy("passenger_id").orderBy(F.desc("n_together"), F.asc("companion_id"))
    return (
        both.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("passenger_id", "rank", "companion_id", "n_together")
    )


TOP_COMPANIONS_SQL = """
WITH p AS (""" + PAIR_COUNTS_SQL + """),
d AS (SELECT passenger_1_id AS passenger_id, passenger_2_id AS companion_id, n_together FROM p
      UNION ALL SELECT passenger_2_id, passenger_1_id, n_together FROM p)
SELECT passenger_id, rank, companion_id, n_together FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY passenger_id ORDER BY n_together DESC, companion_id)
                 AS INTEGER) AS rank FROM d)
WHERE rank <= 3
"""


def co_travel_degree_histogram(bookings: DataFrame) -> DataFrame:
    """How many passengers have each number of distinct co-travellers (0 included)."""
    degrees = _both_directions(pair_counts(bookings)).groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("degree")
    )
    everyone = bookings.where(F.col("passenger_id").isNotNull()).select("passenger_id").distinct()
    return (
        everyone.join(degrees, "passenger_id", "left")
        .select(F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("degree"))
        .groupBy("degree")
        .agg(F.count(F.lit(1)).alias("n_passengers"))
    )


CO_TRAVEL_DEGREE_HISTOGRAM_SQL = """
WITH p AS (SELECT DISTINCT a.passenger_id AS p1, b.passenger_id AS p2
           FROM flight_bookings a JOIN flight_bookings b
             ON a.flight_id = b.flight_id AND a.passenger_id <> b.passenger_id),
deg AS (SELECT p1 AS passenger_id, COUNT(*) AS degree FROM p GROUP BY p1),
everyone AS (SELECT DISTINCT passenger_id FROM flight_bookings WHERE passenger_id IS NOT NULL)
SELECT CAST(COALESCE(degree, 0) AS BIGINT) AS degree, COUNT(*) AS n_passengers
FROM everyone LEFT JOIN deg USING (passenger_id) GROUP BY 1
"""


def approx_pair_counts(bookings: DataFrame, report_above: int = 3) -> DataFrame:
    """Shared-flight counts of frequently co-travelling pairs in bounded memory.

    Counting runs in Spark's hash aggregation, which holds a bounded buffer per
    task and spills sorted runs to disk, so memory does not grow with the
    number of pairs. The counts are exact, which lies inside the allowed
    over-estimate; pairs with ``report_above`` or fewer shared flights are left out.
    """
    return pair_counts(bookings).where(F.col("n_together") > report_above)


def travel_trios(bookings: DataFrame, more_than: int = 3) -> DataFrame:
    """Sets of three passengers together on more than ``more_than`` flights.

    Uses distinct (passenger, flight) keys. A trio on k flights has each of its
    three pairs on at least k flights, so only pairs above the threshold can
    form a trio. Their shared flights are looked up among those of the passenger
    with fewer flights, and trios are grown from them and checked against the
    pair list, instead of enumerating all pairs or triples of every flight.
    """
    keys = (
        bookings.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull())
        .select("passenger_id", "flight_id")
        .distinct()
    )
    strong = pair_totals(keys.withColumn("w", F.lit(1)), [F.count(F.lit(1)).alias("n")]).where(F.col("n") > more_than).select(*PAIR_COLUMNS)
    flown = keys.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n"))
    first, second = (flown.select(F.col("passenger_id").alias(c), F.struct("n", F.col("passenger_id").alias("id")).alias(f"by_{i}")) for i, c in enumerate(PAIR_COLUMNS))
    ranked = strong.join(first, PAIR_COLUMNS[0]).join(second, PAIR_COLUMNS[1])
    ranked = ranked.select(F.least("by_0", "by_1")["id"].alias("a"), F.greatest("by_0", "by_1")["id"].alias("b"))
    ab = ranked.join(keys.withColumnRenamed("passenger_id", "a"), "a").join(keys.withColumnRenamed("passenger_id", "b"), ["b", "flight_id"], "left_semi")
    trios = ab.join(ab.withColumnRenamed("b", "c"), ["flight_id", "a"]).where(F.col("b") < F.col("c"))
    bc = strong.select(F.col("passenger_1_id").alias("b"), F.col("passenger_2_id").alias("c"))
    counts = trios.join(bc, ["b", "c"], "left_semi").groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("n_together"))
    ids = F.sort_array(F.array("a", "b", "c"))
    return counts.where(F.col("n_together") > more_than).select(*[ids[i].alias(f"passenger_{i + 1}_id") for i in range(3)], "n_together")


TRAVEL_TRIOS_SQL = """
WITH k AS (SELECT DISTINCT passenger_id, flight_id FROM flight_bookings
           WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL),
p AS (SELECT a.passenger_id AS p1, b.passenger_id AS p2 FROM k a JOIN k b
        ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
      GROUP BY 1, 2 HAVING COUNT(*) > 3),
t AS (SELECT a.flight_id, a.passenger_id AS p1, b.passenger_id AS p2, c.passenger_id AS p3
      FROM k a JOIN k b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
      JOIN k c ON c.flight_id = a.flight_id AND b.passenger_id < c.passenger_id
      JOIN p ON p.p1 = a.passenger_id AND p.p2 = b.passenger_id)
SELECT p1 AS passenger_1_id, p2 AS passenger_2_id, p3 AS passenger_3_id, COUNT(*) AS n_together
FROM t GROUP BY 1, 2, 3 HAVING COUNT(*) > 3
"""


def flown_together_rolling(bookings: DataFrame, at_least: int = 5, span_days: int = 365) -> DataFrame:
    """Pairs with at least ``at_least`` shared flights inside some ``span_days``
    consecutive days, with the best count and the earliest span start.

    Shared flights come from distinct (passenger, flight, date) rows, dated by
    the earliest date either passenger has on that flight. A pair's total
    shared flights bounds its best span, so pairs below ``at_least`` in total
    are dropped before the per-pair window. A span is anchored at a shared
    flight's date: the window counts flights dated from that day to
    ``span_days - 1`` days later.
    """
    keys = (
        bookings.where(
            F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull() & F.col("flight_date").isNotNull()
        )
        .select("passenger_id", "flight_id", "flight_date")
        .distinct()
    )
    weights = flight_weights(keys, extra_aggs=[F.min("flight_date").alias("d")])
    rows = weighted_pair_rows(weights.withColumn("w", F.lit(1)), ["flight_id"], carry=["d"])
    shared = rows.select(*PAIR_COLUMNS, "flight_id", F.least("d_1", "d_2").alias("d"))
    w_pair = Window.partitionBy(*PAIR_COLUMNS)
    shared = shared.withColumn("n_total", F.count(F.lit(1)).over(w_pair)).where(F.col("n_total") >= at_least)
    day = F.unix_date(F.col("d"))
    in_span = Window.partitionBy(*PAIR_COLUMNS).orderBy(day).rangeBetween(0, span_days - 1)
    spans = shared.withColumn("n_span", F.count(F.lit(1)).over(in_span))
    best = spans.groupBy(*PAIR_COLUMNS).agg(
        F.max("n_span").alias("best_count"),
        F.min_by("d", F.struct(-F.col("n_span"), F.col("d"))).alias("window_start"),
    )
    return best.where(F.col("best_count") >= at_least)


FLOWN_TOGETHER_ROLLING_SQL = """
WITH k AS (SELECT DISTINCT passenger_id, flight_id, flight_date FROM flight_bookings
           WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL AND flight_date IS NOT NULL),
s AS (SELECT a.passenger_id AS p1, b.passenger_id AS p2, a.flight_id,
             LEAST(MIN(a.flight_date), MIN(b.flight_date)) AS d
      FROM k a JOIN k b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
      GROUP BY 1, 2, 3),
w AS (SELECT p1, p2, d, COUNT(*) OVER (PARTITION BY p1, p2 ORDER BY date_diff('day', DATE '1970-01-01', d)
             RANGE BETWEEN CURRENT ROW AND 364 FOLLOWING) AS n_span FROM s),
b AS (SELECT *, MAX(n_span) OVER (PARTITION BY p1, p2) AS best FROM w)
SELECT p1 AS passenger_1_id, p2 AS passenger_2_id, best AS best_count,
       MIN(d) FILTER (WHERE n_span = best) AS window_start
FROM b GROUP BY p1, p2, best HAVING best >= 5
"""
