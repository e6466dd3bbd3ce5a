"""Streaming upkeep of each member's active days and last visit, per platform.

Clickstream files are read as they arrive.  Visits are reduced to distinct
(member, platform, day) with streaming deduplication, whose state is one
row per active day, so repeated deliveries of a message change nothing and
late uploads still count: nothing is dropped for lateness, which is why no
watermark bounds the state.  An aggregate keeps the per-member totals, and
each micro-batch writes only the totals that it changed, into a folder of its
own that a repeated batch replaces.  Every so many batches, the totals of all
members are written together.  ``read_activity_days`` takes the newest of those
and what changed since, so readers always find a complete result, and reading
takes no longer as batches add up.  Progress
and state live in the checkpoint folder, so a stopped job resumes where it
left off and ends with the same result as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.plans.calendar import ACTIVITY_FLOOR
from churnlens.session import run_folder
from churnlens.sources.files import finished_parts
from churnlens.sources.tables import SCHEMAS, read_table

USER = "internal_user_id"
# Batches between two writes of all totals.
MERGE_EVERY = 50
VISITS = (("web", "Page Viewed"), ("ios", "Screen Viewed"), ("android", "Screen Viewed"))


def stream_glob(path: str) -> str:
    """File sources watch a folder or a glob; a single file is watched through a glob of itself."""
    if path.endswith("/") or "*" in path or "[" in path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Clickstream Parquet files under ``path`` as a stream with the declared schema."""
    return (spark.readStream.schema(SCHEMAS["track_events"])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(stream_glob(path)))


def member_visit_days(events: DataFrame, members: DataFrame,
                      floor: dt.date = ACTIVITY_FLOOR) -> DataFrame:
    """Distinct (member, platform, day) visits dated from ``floor`` up to the server's receipt date.

    Web visits carry the member id; app visits carry the external id, which
    is mapped through the members table (a stream-static join).
    """
    visit = F.lit(False)
    for platform, event in VISITS:
        visit = visit | ((F.col("platform") == platform) & (F.col("event") == event))
    day = F.to_date("client_timestamp")
    rows = (events.where(visit & (day >= F.lit(floor)) & (day <= F.to_date("received_at")))
            .select("platform", "user_id", "external_user_id", day.alias("day")))
    web = (rows.where((F.col("platform") == "web") & F.col("user_id").isNotNull())
           .select(F.col("user_id").alias(USER), "platform", "day"))
    ids = members.select(F.col("external_id").alias("external_user_id"), USER)
    apps = (rows.where(F.col("platform").isin("ios", "android"))
            .join(ids, "external_user_id").select(USER, "platform", "day"))
    return web.unionByName(apps).dropDuplicates([USER, "platform", "day"])


def activity_days(visit_days: DataFrame) -> DataFrame:
    """(member, platform, num_days_active, last_visit_date) from distinct visit days."""
    return (visit_days.groupBy(USER, "platform")
            .agg(F.count(F.lit(1)).alias("num_days_active"),
                 F.max("day").alias("last_visit_date")))


def start_activity_days_stream(spark: SparkSession, events_path: str, members: DataFrame,
                               output: str, checkpoint: str,
                               max_files_per_trigger: int = 1000,
                               merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start the job; each micro-batch adds the totals that it changed to ``output``.

    Earlier folders stay; those before the newest ``totals`` folder are no longer read.
    """
    totals = activity_days(member_visit_days(
        read_event_stream(spark, events_path, max_files_per_trigger), members))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        session = batch.sparkSession
        # A repeated batch finds its totals written already, and they are the same.
        if (batch_id + 1) % merge_every == 0 and batch_id not in finished_parts(
                session, output, "totals"):
            read_activity_days(session, output).write.mode("overwrite").parquet(
                f"{output}/totals={batch_id}")

    return (totals.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(publish)
            .start())


def read_activity_days(spark: SparkSession, output: str) -> DataFrame:
    """The current totals: the newest that any batch wrote for each member and platform."""
    merged = max(finished_parts(spark, output, "totals"), default=None)
    later = [n for n in finished_parts(spark, output, "batch") if merged is None or n > merged]
    parts = []
    if merged is not None:
        parts.append(spark.read.parquet(f"{output}/totals={merged}").withColumn("batch", F.lit(merged)))
    if later or not parts:
        parts.append(spark.read.option("basePath", output).parquet(
            *(f"{output}/batch={n}" for n in later)))
    newest = F.max_by(F.struct("num_days_active", "last_visit_date"), "batch").alias("newest")
    return (reduce(DataFrame.unionByName, parts).groupBy(USER, "platform").agg(newest)
            .select(USER, "platform", "newest.*"))


def run_activity_days_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the clickstream table to completion and return the final totals."""
    folder = run_folder(spark, "activity_days_stream")
    members = read_table(spark, root, "members")
    query = start_activity_days_stream(spark, f"{root.rstrip('/')}/track_events.parquet",
                                       members, f"{folder}/totals", f"{folder}/checkpoint")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_activity_days(spark, f"{folder}/totals")


ACTIVITY_DAYS_STREAM_SQL = """
WITH v AS (
  SELECT t.user_id AS internal_user_id, t.platform, CAST(t.client_timestamp AS DATE) AS d
  FROM track_events t
  WHERE t.platform = 'web' AND t.event = 'Page Viewed' AND t.user_id IS NOT NULL
    AND CAST(t.client_timestamp AS DATE) BETWEEN DATE '2017-01-01' AND CAST(t.received_at AS DATE)
  UNION ALL
  SELECT m.internal_user_id, t.platform, CAST(t.client_timestamp AS DATE) AS d
  FROM track_events t JOIN members m ON m.external_id = t.external_user_id
  WHERE t.platform IN ('ios', 'android') AND t.event = 'Screen Viewed'
    AND CAST(t.client_timestamp AS DATE) BETWEEN DATE '2017-01-01' AND CAST(t.received_at AS DATE))
SELECT internal_user_id, platform, count(DISTINCT d) AS num_days_active, max(d) AS last_visit_date
FROM v GROUP BY 1, 2
"""
