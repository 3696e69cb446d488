"""Ready-to-run analyses over a folder of stored tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``flight_bookings``, ``passengers``, ``passenger_updates``, ``booking_feed``,
``flight_csv_lines``) and returns the lazy result DataFrame of one analysis
with the library's default parameters. Analyses that write tables or files
put them in a fresh folder under the session's shared checkpoint directory
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.operators import activity, contacts, countries, duplicates, graph, itinerary, models, occupancy, pairs, presence, quality, register, routes, runs, sequences
from itinera.plans import writes
from itinera.plans.nightly import refresh
from itinera.plans.report_job import run_reports
from itinera.session import work_dir
from itinera.sources.csv import read_csv_as, write_csv
from itinera.sources import raw_lines
from itinera.sources.tables import read_booking_feed, read_bookings, read_country_names, read_csv_lines, read_passenger_updates, read_passengers

YEAR_2017 = (dt.date(2017, 1, 1), dt.date(2017, 12, 31))


def _b(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bookings(spark, data_dir)


def _p(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_passengers(spark, data_dir)


# activity
def flights_per_month(spark, data_dir):
    return activity.flights_per_month(_b(spark, data_dir))


def bookings_per_month(spark, data_dir):
    return activity.bookings_per_month(_b(spark, data_dir))


def calendar_month_flights(spark, data_dir):
    return activity.calendar_month_flights(_b(spark, data_dir))


def passengers_per_month(spark, data_dir):
    return activity.passengers_per_month(_b(spark, data_dir))


def approx_passengers_per_month(spark, data_dir):
    return activity.approx_passengers_per_month(_b(spark, data_dir))


def flights_per_passenger(spark, data_dir):
    return activity.flights_per_passenger(_b(spark, data_dir))


def named_flight_counts(spark, data_dir):
    return activity.named_flight_counts(_b(spark, data_dir), _p(spark, data_dir))


def frequent_flyers(spark, data_dir):
    return activity.frequent_flyers(_b(spark, data_dir), _p(spark, data_dir))


def flyer_rank(spark, data_dir):
    return activity.flyer_rank(_b(spark, data_dir))


def frequent_flyers_by_year(spark, data_dir):
    return activity.frequent_flyers_by_year(_b(spark, data_dir))


def passenger_travel_summary(spark, data_dir):
    return activity.passenger_travel_summary(_b(spark, data_dir))


def home_visits(spark, data_dir):
    return activity.home_visits(_b(spark, data_dir))


def flight_loads(spark, data_dir):
    return activity.flight_loads(_b(spark, data_dir))


def row_counts(spark, data_dir):
    return activity.row_counts(_b(spark, data_dir), _p(spark, data_dir))


# routes
def route_counts(spark, data_dir):
    return routes.route_counts(_b(spark, data_dir))


def top_routes(spark, data_dir):
    return routes.top_routes(_b(spark, data_dir))


def country_traffic(spark, data_dir):
    return routes.country_traffic(_b(spark, data_dir))


def monthly_route_rollup(spark, data_dir):
    return routes.monthly_route_rollup(_b(spark, data_dir))


def country_spellings(spark, data_dir):
    return routes.country_spellings(_b(spark, data_dir))


def heavy_hitter_routes(spark, data_dir):
    return routes.heavy_hitter_routes(_b(spark, data_dir))


def country_hops(spark, data_dir):
    return routes.country_hops(_b(spark, data_dir))


# quality
def flights_in_range(spark, data_dir):
    return quality.flights_in_range(_b(spark, data_dir), *YEAR_2017)


def dedup_bookings(spark, data_dir):
    return quality.dedup_bookings(_b(spark, data_dir))


def duplicate_bookings(spark, data_dir):
    return quality.duplicate_bookings(_b(spark, data_dir))


def flight_consistency(spark, data_dir):
    return quality.flight_consistency(_b(spark, data_dir))


def orphan_bookings(spark, data_dir):
    return quality.orphan_bookings(_b(spark, data_dir), _p(spark, data_dir))


def dedup_passengers(spark, data_dir):
    return quality.dedup_passengers(_p(spark, data_dir))


def passengers_without_bookings(spark, data_dir):
    return quality.passengers_without_bookings(_b(spark, data_dir), _p(spark, data_dir))


def booking_null_profile(spark, data_dir):
    return quality.booking_null_profile(_b(spark, data_dir))


# pairs
def co_passenger_pairs(spark, data_dir):
    return pairs.co_passenger_pairs(_b(spark, data_dir))


def pair_counts(spark, data_dir):
    return pairs.ranked_pair_counts(_b(spark, data_dir))


def flown_together(spark, data_dir):
    return pairs.flown_together(_b(spark, data_dir))


def flown_together_in_range(spark, data_dir):
    return pairs.flown_together_in_range(_b(spark, data_dir), 5, *YEAR_2017)


def flown_together_by_year(spark, data_dir):
    return pairs.flown_together_by_year(_b(spark, data_dir))


def pair_shared_span(spark, data_dir):
    return pairs.pair_shared_span(_b(spark, data_dir))


def companion_counts(spark, data_dir):
    return pairs.companion_counts(_b(spark, data_dir))


def top_companions(spark, data_dir):
    return pairs.top_companions(_b(spark, data_dir))


def co_travel_degree_histogram(spark, data_dir):
    return pairs.co_travel_degree_histogram(_b(spark, data_dir))


def approx_pair_counts(spark, data_dir):
    return pairs.approx_pair_counts(_b(spark, data_dir))


def travel_trios(spark, data_dir):
    return pairs.travel_trios(_b(spark, data_dir))


def flown_together_rolling(spark, data_dir):
    return pairs.flown_together_rolling(_b(spark, data_dir))


# runs and itineraries
def country_visits(spark, data_dir):
    return runs.country_visits(_b(spark, data_dir))


def visit_run_ids(spark, data_dir):
    return runs.visit_run_ids(_b(spark, data_dir))


def run_sizes(spark, data_dir):
    return runs.run_sizes(_b(spark, data_dir))


def longest_run_by_day(spark, data_dir):
    return runs.longest_run_by_day(_b(spark, data_dir))


def longest_run_by_sequence(spark, data_dir):
    return runs.longest_run_by_sequence(_b(spark, data_dir))


def passenger_itinerary(spark, data_dir):
    return itinerary.passenger_itinerary(_b(spark, data_dir))


def itinerary_breaks(spark, data_dir):
    return itinerary.itinerary_breaks(_b(spark, data_dir))


# graph
def co_travel_components(spark, data_dir):
    return graph.co_travel_components(_b(spark, data_dir))


def co_travel_rank(spark, data_dir):
    return graph.co_travel_rank(_b(spark, data_dir))


# sketches
def approx_flight_load_quantiles(spark, data_dir):
    return activity.approx_flight_load_quantiles(_b(spark, data_dir))


# passenger register
def passenger_upsert(spark, data_dir):
    """Apply the change feed and write the updated register; returns the table read back."""
    path = work_dir(spark, "passengers-register")
    register.apply_passenger_changes(_p(spark, data_dir), read_passenger_updates(spark, data_dir)).write.parquet(
        path
    )
    return spark.read.parquet(path)


def passenger_history(spark, data_dir):
    return register.passenger_history(_p(spark, data_dir), read_passenger_updates(spark, data_dir))


# writes
def validate_and_write_bookings(spark, data_dir):
    base = work_dir(spark, "validated-bookings")
    return writes.validate_and_write_bookings(_b(spark, data_dir), f"{base}/clean", f"{base}/quarantine")


def partitioned_bookings_write(spark, data_dir):
    return writes.write_partitioned_bookings(_b(spark, data_dir), work_dir(spark, "bookings-by-month"))


def csv_sink(spark, data_dir):
    """Write the monthly flight report twice to one folder, then read the folder back."""
    path = work_dir(spark, "csv-sink")
    report = activity.flights_per_month(_b(spark, data_dir))
    write_csv(report, path)
    write_csv(report, path)
    return read_csv_as(spark, path, report.schema)


def csv_single_file(spark, data_dir):
    """Write the co-traveller pairs as one sorted CSV part file and read it back in file order."""
    path = work_dir(spark, "csv-single-file")
    report = pairs.flown_together(_b(spark, data_dir))
    order = [F.desc("n_together"), F.asc("passenger_1_id"), F.asc("passenger_2_id")]
    write_csv(report, path, single_file=True, sort_by=order)
    return read_csv_as(spark, path, report.schema)


def report_job(spark, data_dir):
    return run_reports(_b(spark, data_dir), _p(spark, data_dir), work_dir(spark, "reports"))


# raw CSV lines
def ingest_flight_csv(spark, data_dir):
    """Ingest raw lines: write typed bookings and the quarantine; returns the bookings."""
    base = work_dir(spark, "ingest")
    raw_lines.write_ingest(read_csv_lines(spark, data_dir), f"{base}/bookings", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/bookings")


def quarantine_flight_csv(spark, data_dir):
    """Ingest raw lines; returns the quarantine table."""
    base = work_dir(spark, "ingest")
    raw_lines.write_ingest(read_csv_lines(spark, data_dir), f"{base}/bookings", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


# models
def next_destination_model(spark, data_dir):
    return models.next_destination_model(_b(spark, data_dir))


def co_traveller_link_prediction(spark, data_dir):
    return models.co_traveller_link_prediction(_b(spark, data_dir))


# SQL surface and report headers
def longest_run_sql(spark, data_dir):
    return runs.longest_run_sql(_b(spark, data_dir))


def report_headers(spark, data_dir):
    return activity.frequent_flyers_report(_b(spark, data_dir), _p(spark, data_dir))


def passenger_home_country(spark, data_dir):
    return activity.passenger_home_country(_b(spark, data_dir))


def normalized_route_counts(spark, data_dir):
    return routes.normalized_route_counts(_b(spark, data_dir))


# people and flights over time
def contact_trace(spark, data_dir):
    return contacts.contact_trace(_b(spark, data_dir), *YEAR_2017)


def double_registrations(spark, data_dir):
    return duplicates.double_registrations(_p(spark, data_dir), _b(spark, data_dir))


def peak_flight_passengers(spark, data_dir):
    return occupancy.peak_flight_passengers(_b(spark, data_dir), read_booking_feed(spark, data_dir))


# countries under their codes
def country_code_routes(spark, data_dir):
    return countries.country_code_routes(_b(spark, data_dir), read_country_names(spark, data_dir))


def repair_bookings(spark, data_dir):
    """Write the repaired bookings and a quarantine; returns the repaired table."""
    base = work_dir(spark, "repaired-bookings")
    return writes.write_repaired_bookings(_b(spark, data_dir), read_country_names(spark, data_dir), f"{base}/bookings", f"{base}/quarantine")


def monthly_demand_forecast(spark, data_dir):
    return countries.monthly_demand_forecast(_b(spark, data_dir), read_country_names(spark, data_dir), 2019)


# where passengers are, and where they go next
def country_presence(spark, data_dir):
    return presence.country_presence(_b(spark, data_dir), read_country_names(spark, data_dir))


def stays_together(spark, data_dir):
    return presence.stays_together(_b(spark, data_dir), read_country_names(spark, data_dir))


def frequent_country_sequences(spark, data_dir):
    return sequences.frequent_country_sequences(_b(spark, data_dir), read_country_names(spark, data_dir))


def nightly_refresh(spark, data_dir):
    """The whole nightly run over the stored tables; returns the rows written to each output."""
    return refresh(
        _b(spark, data_dir),
        read_csv_lines(spark, data_dir),
        read_booking_feed(spark, data_dir),
        _p(spark, data_dir),
        read_passenger_updates(spark, data_dir),
        work_dir(spark, "nightly"),
    )
