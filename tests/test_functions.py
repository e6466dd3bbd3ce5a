"""Scalar helpers on hand-worked cases."""

import datetime as dt

from pyspark.sql import functions as F

from churnlens.functions import (
    email_domain, json_text, local_date, not_staff_email, quoted_token, round_half_even,
    week_diff, weekday_name)


def test_dates(spark):
    df = spark.createDataFrame([(dt.date(2018, 1, 6), dt.date(2018, 1, 7),
                                 dt.datetime(2018, 1, 7, 3, 0))],
                               "a DATE, b DATE, ts TIMESTAMP_NTZ")
    r = df.select(week_diff("a", "b").alias("sat_sun"),
                  week_diff(F.lit(dt.date(2018, 1, 7)), F.lit(dt.date(2018, 1, 13))).alias("sun_sat"),
                  local_date("ts").alias("ny"), weekday_name("b").alias("day")).first()
    assert (r.sat_sun, r.sun_sat, r.ny, r.day) == (1, 0, dt.date(2018, 1, 6), "Sunday")


def test_text(spark):
    # E-mail addresses and JSON payloads made up for the test.
    rows = [("a@b.example", '{"new_dislikes": ["shellfish"]}'),
            ("A@CREW.EXAMPLE", '{"new_dislikes": ["Fish", "beef"]}'),
            ("x@crew.example", '{"new_dislikes": ["fi'),
            ("no-at-sign", None), (None, "{}")]
    df = spark.createDataFrame(rows, "email STRING, props STRING")
    out = df.select(email_domain("email").alias("domain"),
                    not_staff_email("email", "crew.example").alias("keep"),
                    quoted_token(json_text("props", "new_dislikes"), "fish").alias("fish"),
                    quoted_token(json_text("props", "new_dislikes"), "beef").alias("beef")).collect()
    assert [r.domain for r in out] == ["b.example", "CREW.EXAMPLE", "crew.example", "", None]
    assert [r.keep for r in out] == [True, True, False, True, False]
    assert [r.fish for r in out] == [False, False, False, False, False]
    assert [r.beef for r in out] == [False, True, False, False, False]


def test_only_one_whole_object_has_keys(spark):
    # Texts made up for the test; all but the first three hold more or less than one JSON object.
    texts = ['{"k": "v"}', ' {"a": [1, {"k": 2}], "k": "v"} \n', '{"k": "v", "z": "} {"}', '{"k": "v"} {}', '{"k": "v"}}',
             '{"k": "v"}, {"k": "w"}', '{"k": "v"}], [{"k": "v"}', '{"k": "v"} x}', '["k"]', '{"k": "v"', "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i INT, s STRING")
    got = [r.v for r in df.select("i", json_text("s", "k").alias("v")).orderBy("i").collect()]
    assert got == ['"v"'] * 3 + [""] * 9


def test_round_half_even_matches_numpy(spark):
    import numpy as np
    values = [0.575, 0.125, -0.125, 0.135, 2.675, -0.995, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
