"""The streaming activity job: restart safety, duplicates and late uploads."""

import datetime as dt

import pytest

from churnlens.session import run_folder
from churnlens.sources.files import finished_parts
from churnlens.streaming.activity_stream import read_activity_days, start_activity_days_stream

T = dt.datetime
SCHEMA = ("message_id STRING, platform STRING, user_id BIGINT, external_user_id STRING, "
          "event STRING, client_timestamp TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
          "properties STRING")

# Clickstream rows made up for the test.
BATCH_1 = [("m1", "web", 1, None, "Page Viewed", T(2018, 1, 1, 9), T(2018, 1, 1, 9), None),
           ("m1", "web", 1, None, "Page Viewed", T(2018, 1, 1, 9), T(2018, 1, 1, 9), None),
           ("m2", "ios", None, "x2", "Screen Viewed", T(2018, 1, 2, 9), T(2018, 1, 2, 9), None),
           ("m3", "ios", None, "x2", "Screen Viewed", T(2031, 1, 2, 9), T(2018, 1, 2, 9), None)]
BATCH_2 = [("m4", "web", 1, None, "Page Viewed", T(2017, 12, 1, 9), T(2018, 2, 1, 9), None),
           ("m5", "web", 1, None, "Page Viewed", T(2018, 1, 1, 20), T(2018, 1, 1, 20), None),
           ("m6", "android", None, "x9", "Screen Viewed", T(2018, 1, 3), T(2018, 1, 3), None)]


@pytest.mark.parametrize("merge_every", [1, 2, 50])
def test_restart_gives_the_uninterrupted_result(spark, merge_every):
    members = spark.createDataFrame([(2, "x2")], "internal_user_id BIGINT, external_id STRING")
    root = run_folder(spark, "stream-test")
    events = f"{root}/events"
    spark.createDataFrame(BATCH_1, SCHEMA).coalesce(1).write.parquet(f"{events}/part=1")
    q = start_activity_days_stream(spark, f"{events}/", members, f"{root}/out", f"{root}/ck",
                                   merge_every=merge_every)
    q.processAllAvailable()
    q.stop()
    first = {(r.internal_user_id, r.platform): (r.num_days_active, r.last_visit_date)
             for r in read_activity_days(spark, f"{root}/out").collect()}
    assert first == {(1, "web"): (1, dt.date(2018, 1, 1)), (2, "ios"): (1, dt.date(2018, 1, 2))}
    spark.createDataFrame(BATCH_2, SCHEMA).coalesce(1).write.parquet(f"{events}/part=2")
    q = start_activity_days_stream(spark, f"{events}/", members, f"{root}/out", f"{root}/ck",
                                   merge_every=merge_every)
    q.processAllAvailable()
    q.stop()
    final = {(r.internal_user_id, r.platform): (r.num_days_active, r.last_visit_date)
             for r in read_activity_days(spark, f"{root}/out").collect()}
    assert final == {(1, "web"): (2, dt.date(2018, 1, 1)), (2, "ios"): (1, dt.date(2018, 1, 2))}
    batches = finished_parts(spark, f"{root}/out", "batch")
    assert finished_parts(spark, f"{root}/out", "totals") == [
        n for n in batches if (n + 1) % merge_every == 0]
