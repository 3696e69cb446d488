"""Incremental ingestion of flight CSV files dropped into a landing folder.

A file stream over the landing folder reads each new file whole (one row per
file) and remembers in its checkpoint which files it has processed, so every
file is ingested exactly once across stops and restarts. Lines are split,
bound to the file's own header and classified with the same rules as the
batch ingestion; valid bookings and rejected lines are appended, one folder
per batch id, to the bookings and quarantine tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.sources.raw_lines import classify_lines, lines_of_files, rejected_lines, valid_bookings
from itinera.streaming.feed import per_batch_writer, run_stream


def landing_files(spark: SparkSession, landing_dir: str, name_segments: int = 2, files_per_batch: int = 100) -> DataFrame:
    """New files of ``landing_dir`` as (file_name, value) rows, one per file.

    ``file_name`` keeps the last ``name_segments`` parts of the path (for
    example ``landing/flightData_0000001.csv``). Files whose names start with
    ``.`` or ``_`` are ignored, so writers can drop a file under a hidden name
    and rename it when complete.
    """
    files = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_dir)
    )
    return files.select(
        F.substring_index(F.col("_metadata.file_path"), "/", -name_segments).alias("file_name"), "value"
    )


def run_landing_ingest(
    spark: SparkSession,
    landing_dir: str,
    bookings_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    name_segments: int = 2,
    available_now: bool = True,
) -> None:
    """Ingest every landing file not processed before, then stop (or keep running)."""
    classified = classify_lines(lines_of_files(landing_files(spark, landing_dir, name_segments)))
    writer = per_batch_writer(
        {"valid": (bookings_path, valid_bookings), "rejected": (quarantine_path, rejected_lines)}
    )
    run_stream(classified.writeStream.foreachBatch(writer), checkpoint_dir, "append", available_now)
