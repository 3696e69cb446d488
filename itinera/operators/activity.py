"""Counting operators: events per period, per entity, top-k and ranks.

All aggregations here are decomposable (count, sum, min, max, distinct counts
rewritten by Catalyst into a partial/final pair), so a hot key such as the
unassigned-seat placeholder passenger is combined map-side before any shuffle.
Reference SQL beside each operator states its result for DuckDB over the same
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.columns import HOME, month_of, year_of

# ---------------------------------------------------------------- per month


def flights_per_month(bookings: DataFrame) -> DataFrame:
    """Distinct non-null flight ids per month of the year, all years merged.

    Null dates form one null month, listed first; months without rows are absent.
    """
    return (
        bookings.groupBy(month_of("flight_date").alias("month"))
        .agg(F.count_distinct("flight_id").alias("n_flights"))
        .orderBy(F.col("month").asc_nulls_first())
    )


FLIGHTS_PER_MONTH_SQL = """
SELECT CAST(month(flight_date) AS INTEGER) AS month, COUNT(DISTINCT flight_id) AS n_flights
FROM flight_bookings GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def bookings_per_month(bookings: DataFrame) -> DataFrame:
    """Booking rows per month of the year (repeats and null ids included)."""
    return (
        bookings.groupBy(month_of("flight_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_bookings"))
        .orderBy(F.col("month").asc_nulls_first())
    )


BOOKINGS_PER_MONTH_SQL = """
SELECT CAST(month(flight_date) AS INTEGER) AS month, COUNT(*) AS n_bookings
FROM flight_bookings GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def calendar_month_flights(bookings: DataFrame) -> DataFrame:
    """Distinct flights and booking rows per calendar (year, month)."""
    return (
        bookings.groupBy(year_of("flight_date").alias("year"), month_of("flight_date").alias("month"))
        .agg(F.count_distinct("flight_id").alias("n_flights"), F.count(F.lit(1)).alias("n_bookings"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


CALENDAR_MONTH_FLIGHTS_SQL = """
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       COUNT(DISTINCT flight_id) AS n_flights, COUNT(*) AS n_bookings
FROM flight_bookings GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""


def passengers_per_month(bookings: DataFrame) -> DataFrame:
    """Distinct non-null travelling passengers per month of the year."""
    return (
        bookings.groupBy(month_of("flight_date").alias("month"))
        .agg(F.count_distinct("passenger_id").alias("n_passengers"))
        .orderBy(F.col("month").asc_nulls_first())
    )


PASSENGERS_PER_MONTH_SQL = """
SELECT CAST(month(flight_date) AS INTEGER) AS month, COUNT(DISTINCT passenger_id) AS n_passengers
FROM flight_bookings GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def approx_passengers_per_month(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct passengers per month of the year.

    The sketch is a fixed-size mergeable buffer per month, so memory does not
    grow with the number of passengers; ``rsd`` is the relative standard
    deviation of the estimate.
    """
    return (
        bookings.groupBy(month_of("flight_date").alias("month"))
        .agg(F.approx_count_distinct("passenger_id", rsd).alias("n_passengers"))
        .orderBy(F.col("month").asc_nulls_first())
    )


# ------------------------------------------------------------- per passenger


def flights_per_passenger(bookings: DataFrame) -> DataFrame:
    """Booking rows of every passenger id, a null id forming one row."""
    return bookings.groupBy("passenger_id").agg(F.count(F.lit(1)).alias("n_flights"))


FLIGHTS_PER_PASSENGER_SQL = """
SELECT passenger_id, COUNT(*) AS n_flights FROM flight_bookings GROUP BY passenger_id
"""


def booking_counts(bookings: DataFrame) -> DataFrame:
    """Booking rows per non-null passenger id (the measure of the flyer reports)."""
    return (
        bookings.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )


def named_flight_counts(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Booking counts joined to every matching passenger row, no limit.

    Counting happens before the join, so only one row per passenger crosses the
    shuffle. The join is inner: ids without a name row and passengers without
    bookings drop out; a repeated passenger row repeats the output row. Spark
    picks a broadcast only when adaptive execution measures the register small.
    """
    counts = booking_counts(bookings)
    names = passengers.select("passenger_id", "first_name", "last_name")
    return counts.join(names, "passenger_id", "inner").orderBy(F.desc("n_flights"), F.asc("passenger_id"))


NAMED_FLIGHT_COUNTS_SQL = """
SELECT c.passenger_id, c.n_flights, p.first_name, p.last_name
FROM (SELECT passenger_id, COUNT(*) AS n_flights FROM flight_bookings
      WHERE passenger_id IS NOT NULL GROUP BY passenger_id) c
JOIN passengers p ON p.passenger_id = c.passenger_id
ORDER BY c.n_flights DESC, c.passenger_id
"""


def frequent_flyers(bookings: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` passengers with most booking rows, with names; ties by ascending id.

    Planned as a top-k (TakeOrderedAndProject): each partition keeps its own k
    best rows before the single merge, so no global sort of all passengers.
    """
    return named_flight_counts(bookings, passengers).limit(k)


FREQUENT_FLYERS_SQL = NAMED_FLIGHT_COUNTS_SQL.strip() + "\nLIMIT 100"


def flyer_rank(bookings: DataFrame) -> DataFrame:
    """Dense rank of every passenger by booking rows, largest count first.

    A dense rank is the position of the passenger's count among the *distinct*
    counts. Distinct counts are few: d distinct positive counts sum to at most
    the row count N, so d <= sqrt(2N) (about 1.4 million at 10^12 rows). Only
    that small table is ranked in one ordered window and joined back, so the
    passengers themselves are never funnelled through a single task.
    """
    counts = booking_counts(bookings)
    ranks = (
        counts.select("n_flights")
        .distinct()
        .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_flights"))))
    )
    return counts.join(ranks, "n_flights").select("passenger_id", "n_flights", "rank")


FLYER_RANK_SQL = """
SELECT passenger_id, n_flights, CAST(dense_rank() OVER (ORDER BY n_flights DESC) AS INTEGER) AS rank
FROM (SELECT passenger_id, COUNT(*) AS n_flights FROM flight_bookings
      WHERE passenger_id IS NOT NULL GROUP BY passenger_id)
"""


def frequent_flyers_by_year(bookings: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` passengers by booking rows in each calendar year.

    The ``row_number() <= k`` filter lets Spark insert a partial window group
    limit before the shuffle, so each map task forwards at most k rows per year.
    """
    counts = (
        bookings.where(F.col("passenger_id").isNotNull() & F.col("flight_date").isNotNull())
        .groupBy(year_of("flight_date").alias("year"), "passenger_id")
        .agg(F.count(F.lit(1)).alias("n_flights"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("n_flights"), F.asc("passenger_id"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "passenger_id", "n_flights")
    )


FREQUENT_FLYERS_BY_YEAR_SQL = """
SELECT year, rank, passenger_id, n_flights FROM (
  SELECT year, passenger_id, n_flights,
         CAST(row_number() OVER (PARTITION BY year ORDER BY n_flights DESC, passenger_id) AS INTEGER) AS rank
  FROM (SELECT CAST(year(flight_date) AS INTEGER) AS year, passenger_id, COUNT(*) AS n_flights
        FROM flight_bookings WHERE passenger_id IS NOT NULL AND flight_date IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 10
"""


def passenger_travel_summary(bookings: DataFrame) -> DataFrame:
    """Per passenger: legs, distinct flights and countries, first and last date.

    One scan: each row is unpivoted into its two countries, and the two
    distinct counts share a single grouping by passenger.
    """
    visits = bookings.where(F.col("passenger_id").isNotNull()).select(
        "passenger_id",
        "flight_id",
        "flight_date",
        F.posexplode(F.array("origin", "destination")).alias("pos", "country"),
    )
    return visits.groupBy("passenger_id").agg(
        F.count(F.when(F.col("pos") == 0, F.lit(1))).alias("n_legs"),
        F.count_distinct("flight_id").alias("n_flights"),
        F.count_distinct("country").alias("n_countries"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )


PASSENGER_TRAVEL_SUMMARY_SQL = """
WITH legs AS (SELECT * FROM flight_bookings WHERE passenger_id IS NOT NULL),
countries AS (
  SELECT passenger_id, COUNT(DISTINCT c) AS n_countries FROM (
    SELECT passenger_id, origin AS c FROM legs UNION ALL SELECT passenger_id, destination FROM legs)
  GROUP BY passenger_id)
SELECT l.passenger_id, COUNT(*) AS n_legs, COUNT(DISTINCT flight_id) AS n_flights,
       ANY_VALUE(c.n_countries) AS n_countries, MIN(flight_date) AS first_date, MAX(flight_date) AS last_date
FROM legs l JOIN countries c ON c.passenger_id = l.passenger_id
GROUP BY l.passenger_id
"""


def home_visits(bookings: DataFrame, home: str = HOME) -> DataFrame:
    """Per passenger, rows leaving from and arriving at ``home`` (exact text)."""
    return (
        bookings.where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            F.count(F.when(F.col("origin") == home, F.lit(1))).alias("departures_home"),
            F.count(F.when(F.col("destination") == home, F.lit(1))).alias("arrivals_home"),
        )
    )


HOME_VISITS_SQL = """
SELECT passenger_id,
       COUNT(*) FILTER (WHERE origin = 'UK') AS departures_home,
       COUNT(*) FILTER (WHERE destination = 'UK') AS arrivals_home
FROM flight_bookings WHERE passenger_id IS NOT NULL GROUP BY passenger_id
"""

# ---------------------------------------------------------------- per flight


def flight_loads(bookings: DataFrame) -> DataFrame:
    """Per flight: booking rows, distinct passengers, first and last date."""
    return (
        bookings.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("passenger_id").alias("n_passengers"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
    )


FLIGHT_LOADS_SQL = """
SELECT flight_id, COUNT(*) AS n_rows, COUNT(DISTINCT passenger_id) AS n_passengers,
       MIN(flight_date) AS first_date, MAX(flight_date) AS last_date
FROM flight_bookings WHERE flight_id IS NOT NULL GROUP BY flight_id
"""


def row_counts(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Row counts of the two job inputs, repeats and null rows included."""
    return bookings.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("flight_bookings").alias("table_name"), "n_rows"
    ).unionByName(
        passengers.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("passengers").alias("table_name"), "n_rows")
    )


ROW_COUNTS_SQL = """
SELECT 'flight_bookings' AS table_name, COUNT(*) AS n_rows FROM flight_bookings
UNION ALL SELECT 'passengers', COUNT(*) FROM passengers
"""


def approx_flight_load_quantiles(
    bookings: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of booking rows per flight.

    Loads come from a partial aggregation by flight; the quantiles from
    ``percentile_approx``, a mergeable sketch of bounded size whose rank error
    is at most 1/``accuracy`` of the flight count (0.01% at the default).
    """
    loads = (
        bookings.where(F.col("flight_id").isNotNull())
        .groupBy("flight_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    qs = [float(q) for q in quantiles]
    est = loads.agg(F.percentile_approx("n_rows", qs, accuracy).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value"))


# Display headers of the frequent-flyer report, in column order.
FREQUENT_FLYER_HEADERS = {
    "passenger_id": "Passenger ID",
    "n_flights": "Number of Flights",
    "first_name": "First name",
    "last_name": "Last name",
}


def frequent_flyers_report(bookings: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """``frequent_flyers`` under the report's display headers."""
    return frequent_flyers(bookings, passengers, k).withColumnsRenamed(FREQUENT_FLYER_HEADERS)


FREQUENT_FLYERS_REPORT_SQL = """
SELECT c.passenger_id AS "Passenger ID", c.n_flights AS "Number of Flights",
       p.first_name AS "First name", p.last_name AS "Last name"
FROM (SELECT passenger_id, COUNT(*) AS n_flights FROM flight_bookings
      WHERE passenger_id IS NOT NULL GROUP BY passenger_id) c
JOIN passengers p ON p.passenger_id = c.passenger_id
ORDER BY c.n_flights DESC, c.passenger_id
LIMIT 100
"""


def passenger_home_country(bookings: DataFrame) -> DataFrame:
    """Each passenger's most visited country (origins and destinations, exact
    text), with its visit count and share of the passenger's non-null visits.

    Ties go to the smaller country text. Visits are counted per (passenger,
    country) with partial aggregation; the ranking window per passenger sees
    one row per country spelling, and its ``row_number() = 1`` filter is
    planned with a partial group limit before the shuffle.
    """
    visits = bookings.where(F.col("passenger_id").isNotNull()).select(
        "passenger_id", F.explode(F.array("origin", "destination")).alias("country")
    ).where(F.col("country").isNotNull())
    per_country = visits.groupBy("passenger_id", "country").agg(F.count(F.lit(1)).alias("n_visits"))
    w = Window.partitionBy("passenger_id").orderBy(F.desc("n_visits"), F.asc("country"))
    totals = Window.partitionBy("passenger_id")
    return (
        per_country.withColumn("total", F.sum("n_visits").over(totals))
        .withColumn("r", F.row_number().over(w))
        .where(F.col("r") == 1)
        .select(
            "passenger_id",
            F.col("country").alias("home_country"),
            "n_visits",
            (F.col("n_visits") / F.col("total")).alias("share"),
        )
    )


PASSENGER_HOME_COUNTRY_SQL = """
WITH v AS (SELECT passenger_id, origin AS country FROM flight_bookings WHERE passenger_id IS NOT NULL
           UNION ALL SELECT passenger_id, destination FROM flight_bookings WHERE passenger_id IS NOT NULL),
c AS (SELECT passenger_id, country, COUNT(*) AS n_visits FROM v WHERE country IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY n_visits DESC, country) AS rn,
             SUM(n_visits) OVER (PARTITION BY passenger_id) AS total FROM c)
SELECT passenger_id, country AS home_country, n_visits, n_visits / total AS share FROM r WHERE rn = 1
"""
