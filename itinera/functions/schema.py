"""Declared schemas of the travel tables and binding of raw tables to them.

Source files name columns in camelCase (``passengerId``, ``from`` ...); inside
the library columns are snake_case. ``conform`` binds a table by column *name*
(order and extra columns do not matter) and casts each column to its declared
type, so a missing column or a non-integer id fails instead of turning null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("flight_date", T.DateType()),
    ]
)

PASSENGER_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]
)

BOOKING_COLUMNS = [f.name for f in BOOKING_SCHEMA.fields]
PASSENGER_COLUMNS = [f.name for f in PASSENGER_SCHEMA.fields]

# Source header name -> library column name, as the flight and passenger CSV files spell them.
BOOKING_SOURCE_NAMES = {
    "passengerId": "passenger_id",
    "flightId": "flight_id",
    "from": "origin",
    "to": "destination",
    "date": "flight_date",
}
PASSENGER_SOURCE_NAMES = {
    "passengerId": "passenger_id",
    "firstName": "first_name",
    "lastName": "last_name",
}


def parse_iso_date(col: Column | str) -> Column:
    """Text in ``yyyy-MM-dd`` to a date; null when the text is not a date."""
    return F.try_to_date(F.col(col) if isinstance(col, str) else col, "yyyy-MM-dd")


def _typed(col: Column, data_type: T.DataType, source_type: T.DataType, name: str) -> Column:
    if isinstance(data_type, T.DateType):
        if isinstance(source_type, (T.TimestampType, T.TimestampNTZType)):
            return F.to_date(col)
        return parse_iso_date(col.cast("string"))
    if isinstance(data_type, T.IntegralType):
        # Fail on a value that is not an integer whatever the session's ANSI setting.
        value = col.try_cast(data_type)
        lost = value.isNull()
        if isinstance(source_type, (T.FractionalType, T.DecimalType)):
            lost = lost | (value.cast(source_type) != col)
        return F.when(col.isNotNull() & lost, F.raise_error(
            F.concat(F.lit(f"{name}: not an integer: "), col.cast("string"))
        )).otherwise(value)
    return col.cast(data_type)


def conform(df: DataFrame, schema: T.StructType, source_names: dict[str, str] | None = None) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name and cast them.

    ``source_names`` maps source column names to schema names; a column may be
    found under either name. Text that is not an integer raises at execution
    rather than loading as null, whatever the session's ANSI setting. Dates are
    parsed from ``yyyy-MM-dd`` text (or kept when already dates); unparseable
    date text becomes null, so one bad date does not fail a whole load.
    """
    by_target = {v: k for k, v in (source_names or {}).items()}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = field.name
        elif by_target.get(field.name) in present:
            src = by_target[field.name]
        else:
            raise ValueError(f"input lacks column {by_target.get(field.name, field.name)!r}")
        source_type = df.schema[src].dataType
        if source_type == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(_typed(F.col(src), field.dataType, source_type, src).alias(field.name))
    return df.select(*cols)


def conform_bookings(df: DataFrame) -> DataFrame:
    """Bind a bookings table (source or library names) to ``BOOKING_SCHEMA``."""
    return conform(df, BOOKING_SCHEMA, BOOKING_SOURCE_NAMES)


def conform_passengers(df: DataFrame) -> DataFrame:
    """Bind a passengers table (source or library names) to ``PASSENGER_SCHEMA``."""
    return conform(df, PASSENGER_SCHEMA, PASSENGER_SOURCE_NAMES)


def parse_date_text(df: DataFrame, text_col: str = "date_text", date_col: str = "flight_date") -> DataFrame:
    """Replace a ``yyyy-MM-dd`` text column by a date and its month number.

    Unparseable or null text gives a null date and a null month, never an error.
    """
    parsed = parse_iso_date(text_col)
    cols = [c for c in df.columns if c != text_col]
    return df.select(*cols, parsed.alias(date_col), F.month(parsed).cast("int").alias("month"))
