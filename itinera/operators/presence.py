"""Where passengers are between their flights, and who is in one country at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.operators.contacts import UNASSIGNED
from itinera.operators.countries import REPAIR_BOOKINGS_SQL, repair_bookings
from itinera.operators.pairs import PAIR_COLUMNS, frequent_pairs
from itinera.session import Materializer


def stays(bookings: DataFrame, country_names: DataFrame) -> DataFrame:
    """(passenger_id, country, first_day, last_day) of every known stay; stays of one passenger in one country never share a day.

    A passenger is in a country on each day on which a flight of theirs leaves or
    reaches it. If their next flight date sees them leave a country that they
    reached on this one, they were there on all days between. Repaired bookings
    with a null are left out, and so are unassigned seats.
    """
    flown = repair_bookings(bookings, country_names).dropna().where(F.col("passenger_id") != UNASSIGNED)
    days = flown.groupBy("passenger_id", F.col("flight_date").alias("first_day")).agg(
        F.collect_set("origin").alias("left"), F.collect_set("destination").alias("reached")
    )
    # One row per travel day, so a passenger's rows are bounded by the calendar.
    in_order = Window.partitionBy("passenger_id").orderBy("first_day")
    stayed = F.array_intersect("reached", F.lead("left").over(in_order))
    known = days.select("passenger_id", "first_day", F.array_union("left", "reached").alias("seen"), stayed.alias("stayed"), F.lead("first_day").over(in_order).alias("next_day"))
    last_day = F.when(F.array_contains("stayed", F.col("country")), F.date_sub("next_day", 1)).otherwise(F.col("first_day"))
    return known.withColumn("country", F.explode("seen")).select("passenger_id", "country", "first_day", last_day.alias("last_day"))


def country_presence(bookings: DataFrame, country_names: DataFrame) -> DataFrame:
    """Passengers in each country, as runs of days with the same number of them.

    Every stay adds one on its first day and takes one off after its last. These
    changes are summed per country and day before they are put in a row, so the
    sweep over a country sees one row per day at most, however many travel.
    """
    come, go = (F.struct(day.alias("day"), F.lit(n).alias("change")) for day, n in ((F.col("first_day"), 1), (F.date_add("last_day", 1), -1)))
    changes = stays(bookings, country_names).select("country", F.inline(F.array(come, go))).groupBy("country", "day").agg(F.sum("change").alias("change")).where("change <> 0")
    in_order = Window.partitionBy("country").orderBy("day")
    levels = changes.select(
        "country",
        F.col("day").alias("first_day"),
        F.date_sub(F.lead("day").over(in_order), 1).alias("last_day"),
        F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("n_passengers"),
    )
    return levels.where("n_passengers > 0")


def stays_together(bookings: DataFrame, country_names: DataFrame, more_than: int = 3) -> DataFrame:
    """For pairs with more than ``more_than`` shared flights: days in one country at the same time, and in how many countries.

    A day on which a pair shares two countries counts once. Pairs that never
    meet have zeros, and pairs with an unassigned seat are left out. The pairs are
    written once, since both joins read them and counting them is most of the work.
    """
    pairs = frequent_pairs(bookings, more_than + 1).select(*PAIR_COLUMNS).where(~F.lit(UNASSIGNED).isin(*[F.col(c) for c in PAIR_COLUMNS]))
    pairs = Materializer(bookings.sparkSession, "frequent-pairs").put(pairs)
    known = stays(bookings, country_names)
    first, second = (known.select(F.col("passenger_id").alias(c), "country", F.struct("first_day", "last_day").alias(f"stay_{i}")) for i, c in enumerate(PAIR_COLUMNS))
    met = pairs.join(first, PAIR_COLUMNS[0]).join(second, [PAIR_COLUMNS[1], "country"])
    met = met.where("stay_0.first_day <= stay_1.last_day and stay_1.first_day <= stay_0.last_day").select(
        *PAIR_COLUMNS, "country", F.greatest("stay_0.first_day", "stay_1.first_day").alias("start"), F.least("stay_0.last_day", "stay_1.last_day").alias("end")
    )
    before = Window.partitionBy(*PAIR_COLUMNS).orderBy("start", "end", "country").rowsBetween(Window.unboundedPreceding, -1)
    # Days up to the latest end so far have been counted.
    new_start = F.greatest("start", F.date_add(F.max("end").over(before), 1))
    counted = met.withColumn("days", F.greatest(F.datediff("end", new_start) + 1, F.lit(0)))
    totals = counted.groupBy(*PAIR_COLUMNS).agg(F.sum("days").alias("n_days"), F.count_distinct("country").alias("n_countries"))
    return pairs.join(totals, PAIR_COLUMNS, "left").fillna(0, ["n_days", "n_countries"])


PRESENT_DAYS_SQL = f"""
WITH flown AS (SELECT DISTINCT passenger_id AS p, origin, destination, flight_date AS day FROM ({REPAIR_BOOKINGS_SQL})
               WHERE origin IS NOT NULL AND destination IS NOT NULL AND flight_date IS NOT NULL AND passenger_id <> 1000000001),
dates AS (SELECT p, day, lead(day) OVER (PARTITION BY p ORDER BY day) AS next_day FROM (SELECT DISTINCT p, day FROM flown)),
present AS (
  SELECT p, origin AS country, day FROM flown
  UNION SELECT p, destination, day FROM flown
  UNION SELECT d.p, a.destination, CAST(unnest(generate_series(d.day + 1, d.next_day - 1, INTERVAL 1 DAY)) AS DATE)
        FROM dates d JOIN flown a ON a.p = d.p AND a.day = d.day JOIN flown b ON b.p = d.p AND b.day = d.next_day AND b.origin = a.destination)
"""

COUNTRY_PRESENCE_SQL = PRESENT_DAYS_SQL + """,
daily AS (SELECT country, day, COUNT(*) AS n FROM present GROUP BY 1, 2),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY country, n ORDER BY day) AS INTEGER) AS run FROM daily)
SELECT country, MIN(day) AS first_day, MAX(day) AS last_day, n AS n_passengers FROM runs GROUP BY country, n, run
"""

STAYS_TOGETHER_SQL = PRESENT_DAYS_SQL + """,
pairs AS (SELECT a.passenger_id AS passenger_1_id, b.passenger_id AS passenger_2_id
          FROM flight_bookings a JOIN flight_bookings b ON a.flight_id = b.flight_id AND a.passenger_id < b.passenger_id
          WHERE a.passenger_id <> 1000000001 AND b.passenger_id <> 1000000001 GROUP BY 1, 2 HAVING COUNT(*) > 3)
SELECT passenger_1_id, passenger_2_id, COUNT(DISTINCT b.day) AS n_days, COUNT(DISTINCT b.country) AS n_countries
FROM pairs LEFT JOIN present a ON a.p = passenger_1_id LEFT JOIN present b ON b.p = passenger_2_id AND b.day = a.day AND b.country = a.country
GROUP BY 1, 2
"""
