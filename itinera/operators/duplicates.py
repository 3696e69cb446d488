"""Passengers who may be registered twice, found by nearly equal names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.functions.columns import normalized_text
from itinera.operators.pairs import PAIR_COLUMNS


def _without_one(name: str) -> Column:
    """The name with each of its characters left out in turn."""
    places = F.sequence(F.lit(1), F.length(name))
    return F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))


def close_names(names: DataFrame) -> DataFrame:
    """Pairs of distinct (first, last) names that one inserted, deleted or replaced character makes equal.

    Such a pair shares a name with one character left out, or one name equals
    the other with a character left out. So names meet by these shorter forms
    instead of all with all. Names that share a form are that form with one
    character put in somewhere, so few can meet, however many names there are.
    """
    forms = F.concat(
        F.array(F.xxhash64("first", F.lit("\n"), "last")),
        F.transform(_without_one("first"), lambda f: F.xxhash64(f, F.lit("\n"), F.col("last"))),
        F.transform(_without_one("last"), lambda f: F.xxhash64(F.col("first"), F.lit("\n"), f)),
    )
    keyed = names.select("first", "last", F.explode(F.array_distinct(forms)).alias("form"))
    other = keyed.select(F.col("first").alias("first_2"), F.col("last").alias("last_2"), "form")
    # A name has many forms, so the smaller ones of stored tables grow far beyond what a broadcast can hold.
    met = keyed.join(other.hint("merge"), "form").where(F.struct("first", "last") < F.struct("first_2", "last_2")).drop("form").distinct()
    return met.where(F.levenshtein("first", "first_2") + F.levenshtein("last", "last_2") == 1)


def double_registrations(passengers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Pairs of passenger ids with equal or nearly equal names that never share a flight.

    Names are compared without outer white space and case; ``distance`` is the
    number of characters to change, 0 or 1. Rows whose first or last name is null
    or empty take no part. Two ids on one flight are two people. With several
    names per id, the closest two count.
    """
    named = passengers.select("passenger_id", normalized_text("first_name").alias("first"), normalized_text("last_name").alias("last"))
    named = named.where("passenger_id is not null and first <> '' and last <> ''").distinct().hint("merge")
    second = named.select(F.col("passenger_id").alias("other_id"), F.col("first").alias("first_2"), F.col("last").alias("last_2"))
    same = named.join(second.withColumnsRenamed({"first_2": "first", "last_2": "last"}), ["first", "last"]).where("passenger_id < other_id")
    close = close_names(named.select("first", "last").distinct()).join(named, ["first", "last"]).join(second, ["first_2", "last_2"])
    found = same.select("passenger_id", "other_id", F.lit(0).alias("distance")).unionByName(
        close.where("passenger_id <> other_id").select("passenger_id", "other_id", F.lit(1).alias("distance"))
    )
    low, high = F.least("passenger_id", "other_id"), F.greatest("passenger_id", "other_id")
    pairs = found.groupBy(low.alias(PAIR_COLUMNS[0]), high.alias(PAIR_COLUMNS[1])).agg(F.min("distance").alias("distance"))

    seats = bookings.where("passenger_id is not null and flight_id is not null").select("passenger_id", "flight_id").distinct()
    firsts, seconds = (seats.withColumnRenamed("passenger_id", c) for c in PAIR_COLUMNS)
    together = pairs.select(*PAIR_COLUMNS).join(firsts, PAIR_COLUMNS[0]).join(seconds, [PAIR_COLUMNS[1], "flight_id"], "left_semi")
    return pairs.join(together.select(*PAIR_COLUMNS).distinct(), PAIR_COLUMNS, "left_anti")
