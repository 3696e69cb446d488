"""Stays between flights, shared stays and frequent sequences of countries."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from itinera.functions.schema import BOOKING_SCHEMA
from itinera.operators import presence, sequences
from itinera.sources.tables import read_bookings, read_country_names
from tests.helpers import duck_rows, spark_rows

START = dt.date(2018, 1, 1)


def test_stored_tables_equal_sql(spark, small_dir, duck):
    tables = read_bookings(spark, small_dir), read_country_names(spark, small_dir)
    for job, sql in (
        (presence.country_presence, presence.COUNTRY_PRESENCE_SQL),
        (presence.stays_together, presence.STAYS_TOGETHER_SQL),
        (sequences.frequent_country_sequences, sequences.FREQUENT_COUNTRY_SEQUENCES_SQL),
    ):
        got, (columns, want) = job(*tables), duck_rows(duck, sql)
        assert got.columns == columns and want
        assert spark_rows(got) == want
        assert job(tables[0].limit(0), tables[1]).count() == 0


def _day(n: int) -> dt.date:
    return START + dt.timedelta(n)


def test_stays(spark):
    """Two passengers, with a gap in the first one's route and a day on which the second changes planes; made up for the test."""
    rows = [
        (1, 10, "UK", "FR", _day(0)), (1, 11, "fr ", "DE", _day(5)), (1, 12, "IT", "UK", _day(8)),
        (2, 20, "UK", "FR", _day(3)), (2, 21, "FR", "DE", _day(3)), (2, 22, "DE", "UK", _day(6)),
        (1_000_000_001, 10, "UK", "FR", _day(0)), (None, 10, "UK", "FR", _day(0)), (3, 30, None, "FR", _day(1)), (3, None, "UK", "FR", _day(1)),
    ]
    names = spark.createDataFrame([("France", "FR")], "name string, code string")
    got = presence.country_presence(spark.createDataFrame(rows, BOOKING_SCHEMA), names).collect()
    assert sorted((r.country, (r.first_day - START).days, (r.last_day - START).days, r.n_passengers) for r in got) == [
        ("DE", 3, 4, 1), ("DE", 5, 5, 2), ("DE", 6, 6, 1),
        ("FR", 0, 2, 1), ("FR", 3, 3, 2), ("FR", 4, 5, 1), ("IT", 8, 8, 1),
        ("UK", 0, 0, 1), ("UK", 3, 3, 1), ("UK", 6, 6, 1), ("UK", 8, 8, 1),
    ]


def test_sequences_equal_plain_enumeration(spark):
    """All ordered choices of each passenger's arrivals, counted one by one."""
    rng = random.Random(4)
    rows = [(p, i, "X", rng.choice("ABBC"), _day(rng.randint(0, 6))) for p in range(30) for i in range(6)]
    rows += rows[:20] + [(40, 1, "X", "A", _day(1)), (40, 1, "X", None, _day(1)), (None, 1, "X", "A", _day(2))]
    travels, counts = {}, {}
    for p, _, _, country, day in rows:
        if p is not None and country:
            travels.setdefault(p, set()).add((day, country))
    for visits in travels.values():
        found = set()
        for n in range(2, len(visits) + 1):
            for chosen in combinations(sorted(visits), n):
                if all(a[0] < b[0] for a, b in zip(chosen, chosen[1:])):
                    found.add(tuple(c for _, c in chosen))
        for countries in found:
            counts[countries] = counts.get(countries, 0) + 1
    names = spark.createDataFrame([], "name string, code string")
    got = sequences.frequent_country_sequences(spark.createDataFrame(rows, BOOKING_SCHEMA), names, 20)
    want = {c: n for c, n in counts.items() if n * 100 >= 20 * len(travels)}
    assert {tuple(r.countries): r.n_passengers for r in got.collect()} == want and max(map(len, want)) > 2
