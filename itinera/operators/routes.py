"""Route and country operators: traffic per route and country, roll-ups, reachability.

Countries are compared exactly as stored unless a function says otherwise;
cleaning spellings is a separate, explicit step (``country_spellings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.columns import HOME, is_country_code, month_of, normalized_country, year_of
from itinera.session import Materializer


def route_counts(bookings: DataFrame) -> DataFrame:
    """Per (origin, destination), a null side forming its own value: rows,
    distinct flights and distinct passengers."""
    return bookings.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.count_distinct("flight_id").alias("n_flights"),
        F.count_distinct("passenger_id").alias("n_passengers"),
    )


ROUTE_COUNTS_SQL = """
SELECT origin, destination, COUNT(*) AS n_bookings, COUNT(DISTINCT flight_id) AS n_flights,
       COUNT(DISTINCT passenger_id) AS n_passengers
FROM flight_bookings GROUP BY origin, destination
"""


def top_routes(bookings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` routes (both ends non-null) with most distinct flights.

    Ties go to the smaller origin, then destination, in byte order. Routes are
    aggregated first (one row each), then a top-k keeps k rows per partition
    before a single small merge.
    """
    per_route = (
        bookings.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .groupBy("origin", "destination")
        .agg(F.count_distinct("flight_id").alias("n_flights"))
    )
    top = per_route.orderBy(F.desc("n_flights"), F.asc("origin"), F.asc("destination")).limit(k)
    w = Window.orderBy(F.desc("n_flights"), F.asc("origin"), F.asc("destination"))
    return top.select(F.row_number().over(w).alias("rank"), "origin", "destination", "n_flights")


TOP_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_flights DESC, origin, destination) AS INTEGER) AS rank,
       origin, destination, n_flights
FROM (SELECT origin, destination, COUNT(DISTINCT flight_id) AS n_flights FROM flight_bookings
      WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2)
ORDER BY n_flights DESC, origin, destination LIMIT 10
"""


def country_traffic(bookings: DataFrame) -> DataFrame:
    """Departures and arrivals per country as stored, from one scan.

    Each row is unpivoted into (origin, departure) and (destination, arrival);
    a row from a country to itself adds to both.
    """
    ends = bookings.select(F.posexplode(F.array("origin", "destination")).alias("pos", "country")).where(
        F.col("country").isNotNull()
    )
    return ends.groupBy("country").agg(
        F.count(F.when(F.col("pos") == 0, F.lit(1))).alias("departures"),
        F.count(F.when(F.col("pos") == 1, F.lit(1))).alias("arrivals"),
    )


COUNTRY_TRAFFIC_SQL = """
SELECT country, COUNT(*) FILTER (WHERE pos = 0) AS departures, COUNT(*) FILTER (WHERE pos = 1) AS arrivals
FROM (SELECT origin AS country, 0 AS pos FROM flight_bookings
      UNION ALL SELECT destination, 1 FROM flight_bookings)
WHERE country IS NOT NULL GROUP BY country
"""


def monthly_route_rollup(bookings: DataFrame) -> DataFrame:
    """Booking rows by (year, origin, month) with subtotals per (year, origin),
    per year and a grand total (a ROLLUP).

    ``level`` counts the grouping columns in use (3 down to 0), so a stored null
    origin is told apart from a subtotal row. Rows with a null date are ignored.
    """
    dated = bookings.where(F.col("flight_date").isNotNull()).select(
        year_of("flight_date").alias("year"), "origin", month_of("flight_date").alias("month")
    )
    return (
        dated.rollup("year", "origin", "month")
        .agg(F.count(F.lit(1)).alias("n_bookings"), F.grouping_id().alias("gid"))
        .select(
            "year",
            "origin",
            "month",
            (F.lit(3) - F.bit_count(F.col("gid"))).cast("int").alias("level"),
            "n_bookings",
        )
    )


MONTHLY_ROUTE_ROLLUP_SQL = """
SELECT year, origin, month,
       CAST(3 - (grouping(year) + grouping(origin) + grouping(month)) AS INTEGER) AS level,
       COUNT(*) AS n_bookings
FROM (SELECT CAST(year(flight_date) AS INTEGER) AS year, origin,
             CAST(month(flight_date) AS INTEGER) AS month
      FROM flight_bookings WHERE flight_date IS NOT NULL)
GROUP BY ROLLUP (year, origin, month)
"""


def country_spellings(bookings: DataFrame) -> DataFrame:
    """Profile of raw country values: counts per column and the trimmed,
    upper-cased form, flagged when it is a two-letter code."""
    ends = bookings.select(F.posexplode(F.array("origin", "destination")).alias("pos", "country")).where(
        F.col("country").isNotNull()
    )
    counts = ends.groupBy("country").agg(
        F.count(F.when(F.col("pos") == 0, F.lit(1))).alias("n_origin"),
        F.count(F.when(F.col("pos") == 1, F.lit(1))).alias("n_destination"),
    )
    return counts.select(
        "country",
        normalized_country("country").alias("normalized"),
        is_country_code(normalized_country("country")).alias("is_code"),
        "n_origin",
        "n_destination",
    )


COUNTRY_SPELLINGS_SQL = """
SELECT country, upper(trim(country)) AS normalized,
       regexp_full_match(upper(trim(country)), '[A-Z]{2}') AS is_code,
       COUNT(*) FILTER (WHERE pos = 0) AS n_origin, COUNT(*) FILTER (WHERE pos = 1) AS n_destination
FROM (SELECT origin AS country, 0 AS pos FROM flight_bookings
      UNION ALL SELECT destination, 1 FROM flight_bookings)
WHERE country IS NOT NULL GROUP BY country
"""


def heavy_hitter_routes(bookings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Routes (both ends non-null) carrying at least ``min_share`` of the rows.

    Route keys are bounded by the number of country spellings squared, so the
    partial aggregation keeps a small hash table per task whatever the row
    count; the resulting counts are exact, which is within any error bound. The
    total is a scalar subquery.
    """
    routed = bookings.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
    per_route = routed.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("n_bookings"))
    total = routed.agg(F.count(F.lit(1)).alias("n_total")).scalar()
    return per_route.where(F.col("n_bookings") >= F.lit(min_share) * total).select(
        "origin", "destination", "n_bookings"
    )


HEAVY_HITTER_ROUTES_SQL = """
WITH r AS (SELECT origin, destination, COUNT(*) AS n_bookings FROM flight_bookings
           WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2)
SELECT origin, destination, n_bookings FROM r
WHERE n_bookings >= 0.01 * (SELECT SUM(n_bookings) FROM r)
"""


def country_hops(bookings: DataFrame, start: str = HOME, max_hops: int | None = None) -> DataFrame:
    """Fewest legs from ``start`` to every reachable country over seen routes.

    Breadth-first search as repeated joins: the distinct route table (bounded
    by country spellings squared) is the edge list; each round joins the
    newest frontier to it, keeps countries not reached before and writes the
    reached table to the shared checkpoint folder, which cuts the lineage.
    Stops when a round reaches nothing new, so the answer does not depend on a
    round limit unless ``max_hops`` is given.
    """
    spark = bookings.sparkSession
    store = Materializer(spark, "country-hops", keep=2)
    edges = store.put(
        bookings.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
        .select(F.col("origin").alias("src"), F.col("destination").alias("dst"))
        .distinct(),
        pinned=True,
    )
    reached = store.put(spark.createDataFrame([(start, 0)], "country string, hops int"))
    hops = 0
    while max_hops is None or hops < max_hops:
        frontier = reached.where(F.col("hops") == hops)
        found = (
            frontier.join(edges, frontier["country"] == edges["src"])
            .select(F.col("dst").alias("country"))
            .distinct()
            .join(reached.select("country"), "country", "left_anti")
            .withColumn("hops", F.lit(hops + 1))
        )
        reached = store.put(reached.unionByName(found))
        hops += 1
        if reached.where(F.col("hops") == hops).isEmpty():
            break
    return reached


COUNTRY_HOPS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT origin AS src, destination AS dst FROM flight_bookings
  WHERE origin IS NOT NULL AND destination IS NOT NULL),
walk(country, hops) AS (
  SELECT 'UK', 0
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.country WHERE w.hops < 64)
SELECT country, CAST(MIN(hops) AS INTEGER) AS hops FROM walk GROUP BY country
"""


def normalized_route_counts(bookings: DataFrame) -> DataFrame:
    """Route traffic after cleaning country spellings (trimmed, upper-cased).

    Rows with both ends non-null; ``n_spellings`` is how many raw (origin,
    destination) spellings merged into the cleaned route. Full country names
    stay as names; only case and surrounding spaces are unified.
    """
    cleaned = bookings.where(F.col("origin").isNotNull() & F.col("destination").isNotNull()).select(
        normalized_country("origin").alias("origin"),
        normalized_country("destination").alias("destination"),
        F.struct(F.col("origin"), F.col("destination")).alias("raw"),
        "flight_id",
    )
    return cleaned.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.count_distinct("flight_id").alias("n_flights"),
        F.count_distinct("raw").alias("n_spellings"),
    )


NORMALIZED_ROUTE_COUNTS_SQL = """
SELECT upper(trim(origin)) AS origin, upper(trim(destination)) AS destination, COUNT(*) AS n_bookings,
       COUNT(DISTINCT flight_id) AS n_flights, COUNT(DISTINCT (origin, destination)) AS n_spellings
FROM flight_bookings WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2
"""
