"""Feed merge, ridge leave-one-out, shortest road paths, Moran's I, LISA and local regression against brute force."""

import heapq
import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from terrastat.plans import layers as L

FEED_SCHEMA = ("listing_id string, feed_time timestamp_ntz, price_text string, area_text string, "
               "longitude_text string, latitude_text string, is_sale_text string")


def _feed_rows():
    # Made-up feed rows for the test: repeats, a decimal comma, a euro suffix, unreadable and missing values.
    t0 = datetime(2020, 1, 1)
    return [
        ("a", t0, "100 000", "50,5", "-8.1", "39.1", "sim"),
        ("a", t0, "100 000", "50,5", "-8.1", "39.1", "sim"),
        ("a", t0 + timedelta(days=3), "95000€", "50.5m2", "-8,1", "39.1", "no"),
        ("b", t0 + timedelta(days=1), "n/a", "", None, "39.2", "Y"),
        ("b", t0 + timedelta(days=5), "abc", "70", "-8.2", "39.2", None),
        ("c", t0 + timedelta(days=2), "NaN", "80", "-8.3", "39.3", "não"),
        ("c", t0 + timedelta(days=9), "120000", "80", "-8.3", "39.3", "TRUE"),
    ]


def test_feed_parse_and_quarantine(spark):
    feed = spark.createDataFrame(_feed_rows(), FEED_SCHEMA)
    got = {(r["listing_id"], r["feed_time"]): r for r in L.parse_feed(feed).collect()}
    assert len(got) == 6
    t0 = datetime(2020, 1, 1)
    a0 = got[("a", t0)]
    assert (a0["price"], a0["area"], a0["lon"], a0["is_sale"], a0["status"]) == (100000.0, 50.5, -8.1, True, "ok")
    a1 = got[("a", t0 + timedelta(days=3))]
    assert (a1["price"], a1["area"], a1["lon"], a1["is_sale"]) == (95000.0, 50.5, -8.1, False)
    assert got[("b", t0 + timedelta(days=1))]["status"] == "quarantined"
    assert got[("b", t0 + timedelta(days=5))]["price"] is None
    assert got[("c", t0 + timedelta(days=2))]["is_sale"] is False


def test_feed_state_same_in_batches_and_idempotent(spark):
    feed = spark.createDataFrame(_feed_rows(), FEED_SCHEMA)
    whole = {r["listing_id"]: tuple(r) for r in L.merge_feed_batch(L.empty_state(spark), feed).collect()}
    cut = datetime(2020, 1, 3)
    first = feed.where(F.col("feed_time") < F.lit(cut))
    second = feed.where(F.col("feed_time") >= F.lit(cut))
    s = L.merge_feed_batch(L.empty_state(spark), first)
    s = L.merge_feed_batch(s, first)
    s = L.merge_feed_batch(s, second)
    s = L.merge_feed_batch(s, second)
    batched = {r["listing_id"]: tuple(r) for r in s.collect()}
    assert batched == whole
    assert whole["a"][5] == 2 and whole["a"][1] == 95000.0
    assert whole["c"][5] == 2 and whole["c"][1] == 120000.0


def _ring_graph(n):
    edges = []
    for i in range(n):
        for j in ((i + 1) % n, (i - 1) % n):
            edges.append((i, j, 0.5))
    return edges
