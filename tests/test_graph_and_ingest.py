"""Graph loops, raw-line parsing and CSV round trips against brute force."""

from __future__ import annotations

import random

import csv
import datetime as dt
import re

import numpy as np
import pytest

from itinera.functions.schema import BOOKING_SCHEMA
from itinera.operators import graph
from tests.helpers import spark_rows


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "passenger_1_id bigint, passenger_2_id bigint, n_together bigint")


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1, 4) for i in range(1, 40)] + [(100, 101, 5), (101, 102, 5)]
    labels = dict(spark_rows(graph.connected_components(_edges(spark, chain))))
    assert all(labels[i] == 1 for i in range(1, 41))
    assert labels[100] == labels[101] == labels[102] == 100


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 4), (2, 3, 6), (1, 3, 5), (3, 4, 9), (10, 11, 4)]
    got = {r.passenger_id: r.score for r in graph.weighted_pagerank(_edges(spark, edges)).collect()}
    nodes = sorted(got)
    idx = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, n in edges:
        w[idx[a], idx[b]] += n
        w[idx[b], idx[a]] += n
    p = w / w.sum(1, keepdims=True)
    s = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        s = 0.15 / len(nodes) + 0.85 * (p.T @ s)
    for v in nodes:
        assert abs(got[v] - s[idx[v]]) / s[idx[v]] < 1e-4
    assert abs(sum(got.values()) - 1) < 1e-9


def _reference_parse(rows):
    """Plain-Python parse of (file, line_no, line) rows by the ingestion rules."""
    header = {f: next(csv.reader([l.lstrip("﻿").rstrip("\r")])) for f, n, l in rows if n == 1}
    valid, rejected = {}, {}

    def is_id(x):
        return x is not None and re.fullmatch(r"[+-]?[0-9]+", x) and -(2**63) <= int(x) < 2**63

    def is_date(x):
        if x is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", x):
            return False
        try:
            dt.date.fromisoformat(x)
            return True
        except ValueError:
            return False

    for f, n, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        if n == 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        h = header[f]

        def get(k):
            return fields[h.index(k)] if k in h and h.index(k) < len(fields) else None

        if len(fields) != len(h):
            rejected[(f, n)] = "field_count"
        elif not (is_id(get("passengerId")) and is_id(get("flightId"))):
            rejected[(f, n)] = "bad_id"
        elif not is_date(get("date")):
            rejected[(f, n)] = "bad_date"
        else:
            valid[(f, n)] = (int(get("passengerId")), int(get("flightId")), get("from") or None,
                             get("to") or None, get("date"))
    return valid, rejected


def test_schema_is_declared(spark):
    assert [f.name for f in BOOKING_SCHEMA.fields] == [
        "passenger_id", "flight_id", "origin", "destination", "flight_date"
    ]


def test_conform_accepts_typed_and_text_dates(spark):
    from itinera.functions.schema import conform_bookings

    text = spark.createDataFrame(
        [("1", "7", "FR", "DE", "2017-03-04"), ("2", "8", "FR", "DE", "junk"), ("3", "9", None, "DE", None)],
        "passengerId string, flightId string, `from` string, `to` string, date string",
    )
    got = [tuple(r) for r in conform_bookings(text).orderBy("passenger_id").collect()]
    assert got == [(1, 7, "FR", "DE", dt.date(2017, 3, 4)), (2, 8, "FR", "DE", None), (3, 9, None, "DE", None)]
    stamped = spark.createDataFrame(
        [(1, 7, "FR", "DE", dt.datetime(2017, 3, 4, 0, 0))],
        "passengerId int, flightId long, `from` string, `to` string, date timestamp",
    )
    assert [tuple(r) for r in conform_bookings(stamped).collect()] == [(1, 7, "FR", "DE", dt.date(2017, 3, 4))]


def test_bad_id_fails_without_ansi(spark):
    from itinera.functions.schema import conform_bookings

    bad = spark.createDataFrame([("x1", "7", "FR", "DE", "2017-01-01")],
                                "passengerId string, flightId string, `from` string, `to` string, date string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="not an integer"):
            conform_bookings(bad).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_components_converge_quickly_on_any_numbering(spark, monkeypatch):
    """A long path with shuffled ids and a few random groups, against union-find."""
    rng = random.Random(1)
    ids = rng.sample(range(10**6), 1300)
    links = list(zip(ids[:999], ids[1:1000], strict=True)) + [tuple(rng.sample(ids[1000:], 2)) for _ in range(200)]
    parent = {i: i for link in links for i in link}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    rounds, put = [], graph.Materializer.put
    monkeypatch.setattr(graph.Materializer, "put", lambda *a, **k: rounds.append(1) or put(*a, **k))
    labels = dict(spark_rows(graph.label_components(spark.createDataFrame(links, "a long, b long"))))
    assert labels == {i: root(i) for i in parent} and len(rounds) <= 30
