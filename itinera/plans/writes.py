"""Table writers: validated bookings with a quarantine, and month-partitioned bookings.

Each writer returns a small summary computed from what it wrote (read back
from storage), so the numbers reflect the committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.columns import month_of, year_of
from itinera.functions.schema import BOOKING_COLUMNS
from itinera.operators.countries import repair_bookings
from itinera.operators.quality import null_reason


def validate_and_write_bookings(bookings: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write rows without nulls to ``clean_path`` and the rest, with the first
    null column as ``reason``, to ``quarantine_path``.

    Each of the two writes reads the bookings once and keeps its own rows.
    Returns (target, reason, n_rows) computed from the written tables.
    """
    spark = bookings.sparkSession
    tagged = bookings.select(*BOOKING_COLUMNS, null_reason().alias("reason"))
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    clean = spark.read.parquet(clean_path).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("clean").alias("target"), F.lit(None).cast("string").alias("reason"), "n_rows"
    )
    quarantined = (
        spark.read.parquet(quarantine_path)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("quarantine").alias("target"), "reason", "n_rows")
    )
    return clean.where(F.col("n_rows") > 0).unionByName(quarantined)


VALIDATE_AND_WRITE_BOOKINGS_SQL = """
SELECT target, reason, COUNT(*) AS n_rows FROM (
  SELECT CASE WHEN r IS NULL THEN 'clean' ELSE 'quarantine' END AS target, r AS reason FROM (
    SELECT CASE WHEN passenger_id IS NULL THEN 'null_passenger_id'
                WHEN flight_id IS NULL THEN 'null_flight_id'
                WHEN origin IS NULL THEN 'null_origin'
                WHEN destination IS NULL THEN 'null_destination'
                WHEN flight_date IS NULL THEN 'null_flight_date' END AS r
    FROM flight_bookings))
GROUP BY 1, 2
"""


def write_repaired_bookings(bookings: DataFrame, country_names: DataFrame, repaired_path: str, quarantine_path: str) -> DataFrame:
    """Write the repaired bookings, and the rows without a passenger or flight id as stored to ``quarantine_path``.

    Earlier output is replaced. Returns the repaired table, read back.
    """
    bookings = bookings.select(*BOOKING_COLUMNS)
    repair_bookings(bookings, country_names).write.mode("overwrite").parquet(repaired_path)
    bookings.where("passenger_id is null or flight_id is null").write.mode("overwrite").parquet(quarantine_path)
    return bookings.sparkSession.read.parquet(repaired_path)


def write_partitioned_bookings(bookings: DataFrame, path: str) -> DataFrame:
    """Write bookings into one folder per (year, month) of ``flight_date``.

    Rows are range-partitioned on (year, month, flight id) before the write, so
    each task writes few month folders and a busy month is spread over several
    tasks instead of one. Null dates land in the default (null) partition.
    Returns (year, month, n_rows) per partition, read back from the table.
    """
    spark = bookings.sparkSession
    keyed = bookings.select(
        *BOOKING_COLUMNS, year_of("flight_date").alias("year"), month_of("flight_date").alias("month")
    )
    keyed.repartitionByRange("year", "month", "flight_id").write.mode("overwrite").partitionBy(
        "year", "month"
    ).parquet(path)
    return (
        spark.read.parquet(path)
        .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


PARTITIONED_BOOKINGS_WRITE_SQL = """
SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month,
       COUNT(*) AS n_rows FROM flight_bookings GROUP BY 1, 2
"""


def read_bookings_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """One month of a partitioned bookings table; only that folder is listed and read."""
    return (
        spark.read.parquet(path)
        .where((F.col("year") == year) & (F.col("month") == month))
        .select(*BOOKING_COLUMNS)
    )
