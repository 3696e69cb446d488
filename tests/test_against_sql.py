"""Every analysis with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from itinera.operators import activity, pairs
from itinera.plans import writes
from itinera.sources.tables import read_bookings, read_passenger_updates, read_passengers
from tests.helpers import duck_rows, spark_rows

Y2017 = (dt.date(2017, 1, 1), dt.date(2017, 12, 31))


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return read_bookings(spark, small_dir), read_passengers(spark, small_dir), read_passenger_updates(spark, small_dir)


def test_validated_write_matches_sql(spark, inputs, duck, tmp_path):
    b = inputs[0]
    got = writes.validate_and_write_bookings(b, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert spark_rows(got) == duck_rows(duck, writes.VALIDATE_AND_WRITE_BOOKINGS_SQL)[1]
    clean = spark.read.parquet(str(tmp_path / "clean"))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.count() + quarantine.count() == b.count()


def test_partitioned_write_prunes_months(spark, inputs, duck, tmp_path):
    b = inputs[0]
    path = str(tmp_path / "by_month")
    got = writes.write_partitioned_bookings(b, path)
    assert spark_rows(got) == duck_rows(duck, writes.PARTITIONED_BOOKINGS_WRITE_SQL)[1]
    month = writes.read_bookings_month(spark, path, 2017, 3)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    expected = b.where("year(flight_date) = 2017 AND month(flight_date) = 3")
    assert spark_rows(month) == spark_rows(expected)


SORT_MERGE_CASES = [
    "pair_counts", "pair_counts_salted", "flown_together_in_range", "pair_shared_span", "top_companions",
    "travel_trios", "flown_together_rolling", "visit_run_ids", "longest_run_by_day", "longest_run_by_sequence",
    "passenger_itinerary", "passenger_history", "passenger_upsert", "named_flight_counts", "flyer_rank",
    "orphan_bookings",
]


@pytest.fixture()
def sort_merge_only(spark):
    keys = ["spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_approximate_queries_within_their_bounds(inputs, duck):
    b = inputs[0]
    exact = dict(duck.sql(
        "SELECT CAST(month(flight_date) AS INTEGER), COUNT(DISTINCT passenger_id) FROM flight_bookings GROUP BY 1"
    ).fetchall())
    approx = {r.month: r.n_passengers for r in activity.approx_passengers_per_month(b).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - n) <= 0.05 * n for m, n in exact.items())

    loads = sorted(r[0] for r in duck.sql(
        "SELECT COUNT(*) FROM flight_bookings WHERE flight_id IS NOT NULL GROUP BY flight_id").fetchall())
    for r in activity.approx_flight_load_quantiles(b).collect():
        ranks = [i + 1 for i, v in enumerate(loads) if v == r.value]
        assert ranks and min(abs(k - r.q * len(loads)) for k in ranks) <= 0.01 * len(loads) + 1

    true = {(r[0], r[1]): r[2] for r in pairs.pair_counts(b).collect()}
    total = sum(true.values())
    got = {(r[0], r[1]): r[2] for r in pairs.approx_pair_counts(b).collect()}
    assert {k for k, v in true.items() if v > 10} <= set(got)
    assert all(3 < true[k] <= v <= true[k] + 0.0001 * total for k, v in got.items())
