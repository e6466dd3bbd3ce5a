"""Retention by sign-up month: how many of the members of one month stay subscribed, and how long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.asof import CUTOFF, Calendar
from churnlens.plans.cohorts import active_members
from churnlens.sources.tables import SourceTables

USER = "internal_user_id"
LAST_MONTH_END = dt.date(2018, 3, 31)


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last days of all months from that of ``first`` to that of ``last``."""
    count = (last.year - first.year) * 12 + last.month - first.month + 1
    months = [first.year * 12 + first.month + i for i in range(count)]
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]


def retention_by_signup_month(members: DataFrame, subscription_events: DataFrame,
                              last: dt.date = LAST_MONTH_END) -> DataFrame:
    """One row per sign-up month and later month end up to ``last``, with the members then active.

    Members who left and came back count again.  Only the first sign-up date reaches the driver.
    """
    joined = (members.where(F.to_date("source_created_at") <= F.lit(last))
              .select(USER, F.trunc("source_created_at", "month").alias("signup_month")))
    first = joined.agg(F.min("signup_month")).first()[0] or last
    active = (active_members(subscription_events, Calendar(month_ends(first, last)))
              .join(joined, USER).groupBy("signup_month", CUTOFF).agg(F.count("*").alias("active")))
    until = F.sequence("signup_month", F.trunc(F.lit(last), "month"), F.expr("interval 1 month"))
    grid = (joined.groupBy("signup_month").agg(F.count("*").alias("members"))
            .select("*", F.posexplode(until).alias("months_since", "month"))
            .withColumn(CUTOFF, F.last_day("month")))
    alive = F.coalesce("active", F.lit(0)).cast("bigint")
    return grid.join(active, ["signup_month", CUTOFF], "left").select(
        "signup_month", "months_since", "members", alive.alias("active"),
        (alive / F.col("members")).alias("retained"))


def run_retention_by_signup_month(spark: SparkSession, root: str) -> DataFrame:
    """Retention of every sign-up month up to the end of the data."""
    t = SourceTables(spark, root)
    return retention_by_signup_month(t.members, t.subscription_events)
