"""Cutoff placement and carried-forward totals against brute force, on small built rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from churnlens.operators.asof import (
    Calendar, assign_cutoff, latest_state, lifetime_totals, on_cutoffs_between, trailing_totals)

D = dt.date


@pytest.mark.parametrize("dates", [
    [D(2018, 1, 7), D(2018, 1, 14), D(2018, 1, 21)],          # evenly spaced
    [D(2018, 1, 3), D(2018, 1, 4), D(2018, 1, 20), D(2018, 2, 1)],  # irregular
    [D(2018, 1, 10)],                                          # one date
])
def test_placement_and_totals_match_brute_force(spark, dates):
    cal = Calendar(dates)
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        key = rng.choice([1, 2, 3, None])
        day = D(2017, 12, 20) + dt.timedelta(days=rng.randint(0, 50))
        value = rng.choice([1, 5, None])
        rows.append((key, day, value))
    df = spark.createDataFrame(rows, "k BIGINT, d DATE, v BIGINT")

    placed = {(r.k, r.d, r.cutoff) for r in assign_cutoff(df, "d", cal).collect()}
    for k, d, _ in rows:
        first = min((c for c in dates if c >= d), default=None)
        if first is not None:
            assert (k, d, first) in placed

    got = {(r.k, r.cutoff): (r.v, r.lo, r.hi) for r in lifetime_totals(
        df.withColumn("lo", F.col("d")).withColumn("hi", F.col("d")),
        ["k"], "d", cal, sums=["v"], mins=["lo"], maxs=["hi"]).collect()}
    expected = {}
    for c in dates:
        for k in {r[0] for r in rows}:
            sel = [r for r in rows if r[0] == k and r[1] <= c]
            if sel:
                vals = [r[2] for r in sel if r[2] is not None]
                expected[(k, c)] = (sum(vals) if vals else None,
                                    min(r[1] for r in sel), max(r[1] for r in sel))
    assert got == expected

    week = {(r.k, r.cutoff): r.v for r in trailing_totals(
        df, ["k"], "d", "d", 7, cal, sums=["v"]).collect()}
    expected_week = {}
    for c in dates:
        for k in {r[0] for r in rows}:
            sel = [r for r in rows if r[0] == k and c - dt.timedelta(days=7) <= r[1] <= c]
            if sel:
                vals = [r[2] for r in sel if r[2] is not None]
                expected_week[(k, c)] = sum(vals) if vals else None
    assert week == expected_week


def test_ranges_are_inclusive(spark):
    cal = Calendar([D(2018, 1, 14), D(2018, 1, 21), D(2018, 1, 28)])
    df = spark.createDataFrame([(D(2018, 1, 14), D(2018, 1, 21)), (D(2018, 1, 15), D(2018, 1, 20)),
                                (D(2018, 2, 1), D(2018, 2, 3))], "lo DATE, hi DATE")
    got = sorted((r.lo, r.cutoff) for r in on_cutoffs_between(df, "lo", "hi", cal).collect())
    assert got == [(D(2018, 1, 14), D(2018, 1, 14)), (D(2018, 1, 14), D(2018, 1, 21))]


def test_latest_state_picks_latest_instant_then_tests(spark):
    # Subscription logs made up for the test, with the cutoff Sunday 2018-01-21.
    T = dt.datetime
    rows = [
        (1, T(2018, 1, 1), "activation"), (1, T(2018, 1, 22), "cancelation"),          # active
        (2, T(2018, 1, 1), "activation"), (2, T(2018, 1, 21, 23, 59), "cancelation"),  # not active
        (3, T(2018, 1, 5), "activation"), (3, T(2018, 1, 5), "cancelation"),           # tie: active
        (4, T(2018, 1, 5), None),                                                       # null: not
    ]
    df = spark.createDataFrame(rows, "u BIGINT, ts TIMESTAMP_NTZ, e STRING")
    flag = F.col("e").isNotNull() & (F.col("e") != "cancelation")
    out = latest_state(df, ["u"], "ts", Calendar([D(2018, 1, 21)]), flag)
    active = sorted(r.u for r in out.where("latest_flag").collect())
    assert active == [1, 3]


def test_calendar_bound_is_enforced():
    with pytest.raises(ValueError):
        Calendar([])
    with pytest.raises(ValueError):
        Calendar(D(2000, 1, 1) + dt.timedelta(days=i) for i in range(6000))
