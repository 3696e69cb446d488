"""Readers of the stored travel tables (Parquet folders or files).

Each reader returns a lazy DataFrame; projections and filters applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("flight_bookings", "passengers", "passenger_updates", "booking_feed", "flight_csv_lines", "country_names")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_bookings")


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def read_passenger_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passenger_updates")


def read_booking_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booking_feed")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_csv_lines")


def read_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_names")
