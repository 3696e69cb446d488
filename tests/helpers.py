"""Comparison helpers for tests: rows as sorted, normalised tuples."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def rows_of_arrow(table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    rows = list(zip(*cols)) if cols else []
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return rows_of_arrow(df.toArrow())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    t = con.sql(sql).to_arrow_table()
    return t.column_names, rows_of_arrow(t)


def ordered_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]
