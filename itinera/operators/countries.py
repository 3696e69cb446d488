"""Bookings with all country spellings brought to two-letter codes, and what needs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.columns import month_of, normalized_country, year_of
from itinera.functions.schema import BOOKING_COLUMNS


def code_countries(bookings: DataFrame, country_names: DataFrame, columns: tuple[str, ...] = ("origin", "destination")) -> DataFrame:
    """Replace each country in ``columns`` by its code in ``country_names`` (name, code).

    Names are compared without outer white space and case; the smallest code
    counts if a name has several. Values without an entry stay, normalized in the
    same way, so codes stay codes. Null stays null.
    """
    codes = country_names.groupBy(normalized_country("name").alias("_name")).agg(F.min("code").alias("_code")).where("_name is not null")
    for column in columns:
        named = bookings.withColumn("_name", normalized_country(column)).join(codes, "_name", "left")
        bookings = named.withColumn(column, F.coalesce("_code", "_name")).select(*bookings.columns)
    return bookings


def country_code_routes(bookings: DataFrame, country_names: DataFrame) -> DataFrame:
    """Bookings, distinct flights and distinct passengers per route between country codes."""
    return code_countries(bookings, country_names).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.count_distinct("flight_id").alias("n_flights"),
        F.count_distinct("passenger_id").alias("n_passengers"),
    )


CODED_BOOKINGS_SQL = """
WITH codes AS (SELECT upper(trim(name)) AS name, MIN(code) AS code FROM country_names GROUP BY 1),
coded AS (SELECT passenger_id, flight_id, COALESCE(o.code, upper(trim(origin))) AS origin,
                 COALESCE(d.code, upper(trim(destination))) AS destination, flight_date
          FROM flight_bookings LEFT JOIN codes o ON o.name = upper(trim(origin)) LEFT JOIN codes d ON d.name = upper(trim(destination)))
"""

COUNTRY_CODE_ROUTES_SQL = CODED_BOOKINGS_SQL + """
SELECT origin, destination, COUNT(*) AS n_bookings, COUNT(DISTINCT flight_id) AS n_flights, COUNT(DISTINCT passenger_id) AS n_passengers
FROM coded GROUP BY 1, 2
"""


def repair_bookings(bookings: DataFrame, country_names: DataFrame) -> DataFrame:
    """One row per passenger and flight, with the route and date that most of the flight's rows agree on.

    Countries are coded first, and rows that are then equal count once. Each of
    origin, destination and date is agreed on by itself, nulls aside; ties go to
    the smallest value. Rows without a passenger still have a say, but neither
    they nor rows without a flight are returned.
    """
    rows = code_countries(bookings.select(*BOOKING_COLUMNS), country_names).where("flight_id is not null").distinct()
    # A flight has few distinct routes and dates, so the counts behind a mode stay small.
    agreed = rows.groupBy("flight_id").agg(*[F.mode(c, deterministic=True).alias(c) for c in ("origin", "destination", "flight_date")])
    seats = bookings.where("flight_id is not null and passenger_id is not null").select("passenger_id", "flight_id").distinct()
    return seats.join(agreed, "flight_id").select(*BOOKING_COLUMNS)


REPAIR_BOOKINGS_SQL = CODED_BOOKINGS_SQL + """,
r AS (SELECT DISTINCT * FROM coded WHERE flight_id IS NOT NULL),
o AS (SELECT flight_id, origin FROM r WHERE origin IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY COUNT(*) DESC, origin) = 1),
d AS (SELECT flight_id, destination FROM r WHERE destination IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY COUNT(*) DESC, destination) = 1),
t AS (SELECT flight_id, flight_date FROM r WHERE flight_date IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY COUNT(*) DESC, flight_date) = 1)
SELECT p.passenger_id, p.flight_id, origin, destination, flight_date
FROM (SELECT DISTINCT passenger_id, flight_id FROM r WHERE passenger_id IS NOT NULL) p
LEFT JOIN o USING (flight_id) LEFT JOIN d USING (flight_id) LEFT JOIN t USING (flight_id)
"""


def monthly_demand_forecast(bookings: DataFrame, country_names: DataFrame, year: int, years: int = 3) -> DataFrame:
    """Forecast the bookings to each country in each month of ``year`` from earlier years alone.

    A country's level is its mean yearly demand over the last ``years`` years, and
    a month's share is learned from all countries together, which evens out the
    noise of single routes. The forecast is their product; a country without
    recent bookings gets 0. One row per month for every destination with a
    booking before ``year``.
    """
    earlier = bookings.where((F.col("flight_date") < F.make_date(F.lit(year), F.lit(1), F.lit(1))) & F.col("destination").isNotNull())
    # Counted by raw spelling first, so that few rows are coded.
    monthly = earlier.groupBy("destination", year_of("flight_date").alias("year"), month_of("flight_date").alias("month")).count()
    coded = code_countries(monthly, country_names, ("destination",))
    recent = F.when(F.col("year") >= year - years, F.col("count"))
    levels = coded.groupBy("destination").agg((F.coalesce(F.sum(recent), F.lit(0)) / years).alias("level"))
    months = coded.groupBy("month").agg(F.coalesce(F.sum(recent), F.lit(0)).alias("n"))
    # At most twelve rows in all.
    total = F.nullif(F.sum("n").over(Window.partitionBy(F.lit(0))), F.lit(0))
    seasons = months.select("month", (F.col("n") / total).alias("share"))
    every = levels.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    predicted = F.col("level") * F.coalesce("share", F.lit(0.0))
    return every.join(seasons, "month", "left").select("destination", "month", predicted.cast("double").alias("predicted"))
