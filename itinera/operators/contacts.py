"""Contacts on shared flights, followed in the order of time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.session import Materializer

#: The passenger id that stands for unassigned seats.
UNASSIGNED = 1_000_000_001


def seated(bookings: DataFrame) -> DataFrame:
    """Distinct (flight_id, passenger_id) of real passengers with the flight's most frequent date, ties to the earliest.

    Flights without any date are left out.
    """
    rows = bookings.where(F.col("passenger_id").isNotNull() & F.col("flight_id").isNotNull() & (F.col("passenger_id") != UNASSIGNED))
    dates = rows.groupBy("flight_id").agg(F.mode("flight_date", deterministic=True).alias("flight_date")).where("flight_date is not null")
    return rows.select("flight_id", "passenger_id").distinct().join(dates, "flight_id")


def contact_trace(bookings: DataFrame, first: dt.date, last: dt.date, days: int = 14) -> DataFrame:
    """Everyone exposed within ``days`` days of the fullest flight between two dates.

    The fullest flight has the most distinct passengers, ties to the smallest id;
    they are exposed on its date. On each later day, everyone on a flight is
    exposed if anyone on it was exposed on an earlier day. Returns (passenger_id,
    exposed_on, flight_id): the first exposure and the smallest flight behind it.

    Each day is one round of joins on that day's seats, and its result is written
    to the shared folder. Seats outside the traced days are never read again.
    """
    store = Materializer(bookings.sparkSession, "contacts")
    seats = seated(bookings)
    sizes = seats.where(F.col("flight_date").between(first, last)).groupBy("flight_id", "flight_date").count()
    index = sizes.orderBy(F.desc("count"), "flight_id").first()
    start = index.flight_date if index else first
    traced = seats.where(F.col("flight_date").between(start, start + dt.timedelta(days)))
    seats = store.put(traced.repartition("flight_date"), pinned=True)
    on_index = F.col("flight_id") == F.lit(index.flight_id if index else None)
    exposed = store.put(seats.where(on_index).select("passenger_id", F.col("flight_date").alias("exposed_on"), "flight_id"))
    for day in range(1, days + 1):
        today = seats.where(F.col("flight_date") == start + dt.timedelta(day)).select("flight_id", "passenger_id")
        flights = today.join(exposed.select("passenger_id"), "passenger_id", "left_semi").select("flight_id").distinct()
        met = today.join(flights, "flight_id", "left_semi").groupBy("passenger_id").agg(F.min("flight_id").alias("flight_id"))
        new = met.join(exposed.select("passenger_id"), "passenger_id", "left_anti")
        exposed = store.put(exposed.unionByName(new.withColumn("exposed_on", F.lit(start + dt.timedelta(day)))))
    return exposed.select("passenger_id", "exposed_on", "flight_id")


CONTACT_TRACE_SQL = """
WITH RECURSIVE b AS (
  SELECT passenger_id, flight_id, flight_date FROM flight_bookings
  WHERE passenger_id IS NOT NULL AND flight_id IS NOT NULL AND passenger_id <> 1000000001),
votes AS (SELECT flight_id, flight_date, COUNT(*) AS n FROM b WHERE flight_date IS NOT NULL GROUP BY 1, 2),
dates AS (SELECT flight_id, arg_min(flight_date, (-n, flight_date)) AS day FROM votes GROUP BY 1),
seats AS (SELECT DISTINCT b.flight_id, b.passenger_id, dates.day FROM b JOIN dates USING (flight_id)),
start AS (SELECT flight_id, day FROM seats WHERE year(day) = 2017 GROUP BY 1, 2 ORDER BY COUNT(*) DESC, flight_id LIMIT 1),
traced AS (SELECT seats.* FROM seats, start WHERE seats.day BETWEEN start.day AND start.day + 14),
met AS (
  SELECT passenger_id, day, flight_id FROM traced WHERE flight_id = (SELECT flight_id FROM start)
  UNION
  SELECT others.passenger_id, others.day, others.flight_id
  FROM met JOIN traced own ON own.passenger_id = met.passenger_id AND own.day > met.day
  JOIN traced others ON others.flight_id = own.flight_id)
SELECT passenger_id, MIN(day) AS exposed_on, arg_min(flight_id, (day, flight_id)) AS flight_id FROM met GROUP BY passenger_id
"""
