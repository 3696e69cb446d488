"""Hand-checked results on small itineraries built in the test.

All bookings and names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from itinera.functions.columns import is_country_code, normalized_country
from itinera.functions.schema import BOOKING_SCHEMA, PASSENGER_SCHEMA, conform
from itinera.operators import activity, pairs
from tests.helpers import ordered_rows

D = dt.date

# One row per flight: (flight, origin, destination, date, passengers on it).
SMALL_FLIGHTS = [
    (31, "UK", "NO", D(2018, 3, 2), [11, 12, 13]),
    (32, "NO", "SE", D(2018, 3, 9), [11, 12]),
    (33, "SE", "UK", D(2018, 4, 1), [11, 12]),
    (34, "UK", "PT", D(2018, 7, 21), [11, 12, 14]),
    (35, "PT", "MA", D(2018, 7, 30), [12, 14]),
    (36, "IT", "GR", D(2018, 7, 30), [15]),
]


@pytest.fixture(scope="module")
def small(spark):
    rows = [(p, f, o, d, day) for f, o, d, day, ps in SMALL_FLIGHTS for p in ps]
    bookings = spark.createDataFrame(rows, BOOKING_SCHEMA)
    names = spark.createDataFrame([(i, f"Given{i}", f"Family{i}") for i in range(11, 16)], PASSENGER_SCHEMA)
    return bookings, names


def test_flights_and_bookings_per_month(small):
    b, _ = small
    assert ordered_rows(activity.flights_per_month(b)) == [(3, 2), (4, 1), (7, 3)]
    assert ordered_rows(activity.bookings_per_month(b)) == [(3, 5), (4, 2), (7, 6)]


def test_frequent_flyers_order(small):
    b, p = small
    got = [(r[0], r[1]) for r in ordered_rows(activity.frequent_flyers(b, p))]
    assert got == [(12, 5), (11, 4), (14, 2), (13, 1), (15, 1)]


def test_pairs_thresholds(small):
    b, _ = small
    assert ordered_rows(pairs.flown_together(b, 3)) == [(11, 12, 4)]
    assert ordered_rows(pairs.flown_together(b, 1)) == [(11, 12, 4), (12, 14, 2)]
    counts = [(11, 12, 4), (12, 14, 2), (11, 13, 1), (11, 14, 1), (12, 13, 1)]
    assert ordered_rows(pairs.ranked_pair_counts(b)) == counts
    march = ordered_rows(pairs.flown_together_in_range(b, 1, D(2018, 3, 1), D(2018, 3, 31)))
    assert march == [(*pair, "2018-03-01", "2018-03-31") for pair in [(11, 12, 2), (11, 13, 1), (12, 13, 1)]]
    one_day = ordered_rows(pairs.flown_together_in_range(b, 1, D(2018, 7, 30), D(2018, 7, 30)))
    assert one_day == [(12, 14, 1, "2018-07-30", "2018-07-30")]
    assert ordered_rows(pairs.flown_together_in_range(b, 1, D(2018, 4, 30), D(2018, 3, 1))) == []


# Run cases: one passenger per case, legs as (flight, origin, destination, day offset).
RUN_CASES = {
    "documented": ([(1, "UK", "FR", 0), (2, "FR", "US", 1), (3, "US", "CN", 2), (4, "CN", "UK", 3),
                    (5, "UK", "DE", 4), (6, "DE", "UK", 5)], 3, 3),
    "never_leaves": ([(1, "UK", "UK", 0)], -1, 0),
    "same_day_round_trip": ([(1, "UK", "FR", 0), (2, "FR", "UK", 0)], 0, 1),
    "same_day_transit": ([(1, "IT", "DE", 0), (2, "DE", "UK", 0), (3, "UK", "FR", 0), (4, "FR", "US", 1)], 3, 2),
    "gap": ([(1, "FR", "UK", 0), (2, "DE", "IT", 1)], 3, 2),
    "revisits": ([(1, "FR", "DE", 0), (2, "DE", "FR", 1), (3, "FR", "DE", 2)], 2, 2),
    "lower_case": ([(1, "uk", "fr", 0), (2, "fr", "uk", 1), (3, "uk", "de", 2)], 3, 3),
    "null_country": ([(1, "FR", None, 0)], 1, 1),
}


def test_other_edge_cases(spark):
    rows = [
        (1, 10, "UK", "FR", D(2016, 1, 3)),
        (2, 11, "FR", "UK", D(2017, 1, 9)),
        (3, 12, "FR", "DE", None),
        # passengers 4 and 5 listed 2 and 3 times on flight 13
        (4, 13, "DE", "IT", D(2017, 5, 1)),
        (4, 13, "DE", "IT", D(2017, 5, 1)),
        (5, 13, "DE", "IT", D(2017, 5, 1)),
        (5, 13, "DE", "IT", D(2017, 5, 1)),
        (5, 13, "DE", "IT", D(2017, 5, 1)),
        (None, 13, "DE", "IT", D(2017, 5, 1)),
        (6, None, "DE", "IT", D(2017, 5, 1)),
    ]
    b = spark.createDataFrame(rows, BOOKING_SCHEMA)
    per_month = dict(ordered_rows(activity.flights_per_month(b)))
    assert per_month[None] == 1 and per_month[1] == 2 and per_month[5] == 1
    assert ordered_rows(pairs.pair_counts(b)) == [(4, 5, 6)]
    counts = dict(ordered_rows(activity.flights_per_passenger(b)))
    assert counts[4] == 2 and counts[5] == 3 and counts[None] == 1
    assert ordered_rows(pairs.flown_together_in_range(b, 1, D(2017, 1, 1), D(2017, 12, 31))) == [
        (4, 5, 6, "2017-01-01", "2017-12-31")
    ]


def test_ties_at_the_cut_keep_lowest_ids(spark):
    rows = [(i, 1000 + i, "FR", "DE", D(2017, 1, 1)) for i in range(1, 102)]
    b = spark.createDataFrame(rows, BOOKING_SCHEMA)
    names = spark.createDataFrame([(i, "A", "B") for i in range(2, 102)], PASSENGER_SCHEMA)
    got = [r[0] for r in ordered_rows(activity.frequent_flyers(b, names))]
    assert got == list(range(2, 102))


def test_salted_hot_flight_matches_brute_force(spark):
    # made up for the test: one charter with 300 passengers, some listed twice, plus small flights
    rows = [(p, 900, "UK", "ES", D(2018, 7, 1)) for p in range(1, 301)]
    rows += [(p, 900, "UK", "ES", D(2018, 7, 1)) for p in range(1, 301, 7)]
    rows += [(p, 901 + p % 5, "ES", "UK", D(2018, 7, 8)) for p in range(1, 61)]
    b = spark.createDataFrame(rows, BOOKING_SCHEMA)
    expected: dict[tuple[int, int], int] = {}
    by_flight: dict[int, list[int]] = {}
    for p, f, *_ in rows:
        by_flight.setdefault(f, []).append(p)
    for ps in by_flight.values():
        for i, a in enumerate(ps):
            for c in ps[i + 1:]:
                if a != c:
                    key = (min(a, c), max(a, c))
                    expected[key] = expected.get(key, 0) + 1
    got = {(r[0], r[1]): r[2] for r in pairs.pair_counts(b, hot_group_size=50).collect()}
    assert got == expected
    plain = {(r[0], r[1]): r[2] for r in pairs.pair_counts(b, hot_group_size=None).collect()}
    assert plain == expected


def test_country_white_space_and_codes(spark):
    rows = spark.createDataFrame([("\tuk \n",), ("UK\n",), ("\u00a0Fr",)], "c string")
    clean = rows.select(normalized_country("c").alias("c"), is_country_code("c").alias("raw"))
    assert [tuple(r) for r in clean.collect()] == [("UK", False), ("UK", False), ("FR", False)]


def test_fractional_ids_are_rejected(spark):
    whole = spark.createDataFrame([(2.0,)], "passenger_id double")
    assert conform(whole, PASSENGER_SCHEMA[:1]).first()[0] == 2
    with pytest.raises(Exception, match="not an integer"):
        conform(spark.createDataFrame([(1.5,)], "passenger_id double"), PASSENGER_SCHEMA[:1]).collect()
