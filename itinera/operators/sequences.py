"""Countries that many passengers travel to one after the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators.contacts import UNASSIGNED
from itinera.operators.countries import code_countries
from itinera.session import Materializer


def _next_countries(frequent: DataFrame) -> DataFrame:
    """(countries, next): each frequent sequence with the countries that may follow it.

    A longer sequence can only be frequent if it is so without its first country,
    which leaves few to count.
    """
    ends = frequent.select(F.expr("slice(countries, 1, size(countries) - 1)").alias("middle"), F.element_at("countries", -1).alias("country"))
    starts = frequent.select("countries", F.expr("slice(countries, 2, size(countries) - 1)").alias("middle"))
    return starts.join(ends.groupBy("middle").agg(F.collect_set("country").alias("next")), "middle").select("countries", "next")


def frequent_country_sequences(bookings: DataFrame, country_names: DataFrame, percent: int = 5) -> DataFrame:
    """Sequences of two or more countries that at least ``percent`` % of the passengers with an arrival follow.

    A passenger follows a sequence if they arrived in its countries in that order
    on rising dates, whatever lies between. Unassigned seats are no passenger.

    Sequences grow by one country a round. Of each passenger and sequence only the
    earliest day on which it can be complete is kept, since whatever can follow a
    later day can follow that one. Each round is written to the shared folder.
    """
    store = Materializer(bookings.sparkSession, "sequences", keep=3)
    known = bookings.where(F.col("passenger_id") != UNASSIGNED).select("passenger_id", "destination", "flight_date").dropna()
    coded = code_countries(known, country_names, ("destination",)).withColumnRenamed("destination", "country")
    visits = coded.groupBy("passenger_id", "country").agg(F.array_sort(F.collect_set("flight_date")).alias("days"))
    # At most one element per country.
    travels = store.put(visits.groupBy("passenger_id").agg(F.collect_list(F.struct("country", "days")).alias("visits")), pinned=True)
    needed = travels.count() * percent
    partitions = int(bookings.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    followed = travels.select("passenger_id", F.inline("visits")).select("passenger_id", F.array("country").alias("countries"), F.col("days")[0].alias("day"))
    levels = []
    while True:
        counts = followed.groupBy("countries").agg(F.count("*").alias("n_passengers"))
        frequent = store.put(counts.where(F.col("n_passengers") * 100 >= needed), pinned=True)
        levels.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, levels).where("size(countries) > 1")
        later = F.filter("visits", lambda v: F.array_contains("next", v.country) & (F.element_at(v.days, -1) > F.col("day")))
        # Growing multiplies rows, so its small input keeps the full partition count.
        spread = followed.join(_next_countries(frequent), "countries").repartition(partitions, "passenger_id")
        grown = spread.join(travels, "passenger_id").withColumn("visit", F.explode(later))
        next_day = F.array_min(F.filter("visit.days", lambda d: d > F.col("day")))
        followed = store.put(grown.select("passenger_id", F.array_append("countries", F.col("visit.country")).alias("countries"), next_day.alias("day")))


FREQUENT_COUNTRY_SEQUENCES_SQL = """
WITH RECURSIVE codes AS (SELECT upper(trim(name)) AS name, MIN(code) AS code FROM country_names GROUP BY 1),
arrivals AS (SELECT DISTINCT passenger_id AS p, COALESCE(code, upper(trim(destination))) AS country, flight_date AS day
             FROM flight_bookings LEFT JOIN codes ON name = upper(trim(destination))
             WHERE passenger_id <> 1000000001 AND destination IS NOT NULL AND flight_date IS NOT NULL),
followed AS (
  SELECT p, [country] AS countries, MIN(day) AS day, 1::BIGINT AS n, 0::BIGINT AS least FROM arrivals GROUP BY p, country
  UNION ALL
  SELECT * FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY countries) AS n, (SELECT COUNT(DISTINCT p) FROM arrivals) AS least
    FROM (SELECT f.p, list_append(f.countries, a.country) AS countries, MIN(a.day) AS day
          FROM followed f JOIN arrivals a ON a.p = f.p AND a.day > f.day GROUP BY 1, 2))
  WHERE n * 20 >= least)
SELECT countries, COUNT(*) AS n_passengers FROM followed WHERE len(countries) > 1 GROUP BY 1
"""
