"""Plans and splits that matter on large data, provoked on small rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from itinera.operators import  pairs, presence


@pytest.fixture
def no_broadcasts(spark):
    """Joins as on large tables: by shuffle, with adaptive execution on."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_pair_join_keeps_its_partitions_without_broadcasts(spark, small_dir, no_broadcasts):
    counts = pairs.pair_counts(spark.read.parquet(f"{small_dir}/flight_bookings.parquet"))
    counts.collect()
    plan = counts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    kept = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line and "slot" in line]
    assert kept and all(f", {spark.conf.get('spark.sql.shuffle.partitions')})" in line for line in kept)


@pytest.mark.parametrize("query", [pairs.pair_counts, pairs.flown_together_by_year, pairs.pair_shared_span, pairs.travel_trios])
def test_pair_rows_are_counted_where_they_arise(spark, small_dir, no_broadcasts, query):
    plan = query(spark.read.parquet(f"{small_dir}/flight_bookings.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"Exchange hashpartitioning\((year#\d+, )?passenger_1_id#\d+L, passenger_2_id#\d+L", plan)


def test_bookings_are_read_once_and_pairs_counted_once_for_a_sorted_list(spark, small_dir, no_broadcasts):
    found = pairs.flown_together(spark.read.parquet(f"{small_dir}/flight_bookings.parquet"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1
    after_sort = plan.split("Exchange rangepartitioning")[1]
    assert "REPARTITION_BY_COL" in after_sort.split("HashAggregate")[0]


def test_shared_stays_do_not_count_pairs_again_for_each_join(spark, small_dir, no_broadcasts):
    bookings, names = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("flight_bookings", "country_names"))
    assert "later_lower" not in presence.stays_together(bookings, names)._jdf.queryExecution().executedPlan().toString()


def one_busy_passenger(spark):
    """Made up for the test: passenger 0 holds most rows, all without a date."""
    rows = [(0, i % 90, "UK" if i % 7 == 0 else f"C{i % 5}", f"C{i % 11}", None) for i in range(600)]
    rows += [(0, None, "C1", "C2", None), (0, 3, "C9", "UK", dt.date(2017, 1, 2))]
    rows += [(1, i, "UK", f"C{i}", dt.date(2017, 1, 1 + i)) for i in range(5)]
    return spark.createDataFrame(rows, "passenger_id long, flight_id long, origin string, destination string, flight_date date")
