"""Training rows of the behaviour models: what members did before each weekly date, and just after.

One row per fold and eligible member.  Features look back over the fold's input dates, outcomes
look at the week that follows, and drift compares the features of two spans of folds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.asof import CUTOFF, Calendar, on_cutoffs_between, trailing_totals
from churnlens.operators.joins import left_join_all
from churnlens.operators.ranking import totals_above
from churnlens.plans.calendar import (
    ELIGIBILITY_FOLDS, INPUT_WIDTH_DAYS, LAST_OUTCOME_DATE, weekly_input_dates)
from churnlens.plans.cohorts import ELIGIBLE_MEMBERS_BY_FOLD_SQL, eligible_members
from churnlens.plans.features.activity import member_events
from churnlens.session import run_folder
from churnlens.sources.tables import SourceTables

USER = "internal_user_id"
KEYS = ("internal_user_id", "input_date")
FOLD_DATES = weekly_input_dates(LAST_OUTCOME_DATE, ELIGIBILITY_FOLDS)
OUTCOME_DAYS = 7
MONEY = "decimal(28,2)"
FEATURES = ("boxes_shipped", "boxes_skipped", "box_value", "days_active", "reviews_written",
            "mean_stars", "tickets", "credit_issued")
BEHAVIOURS = ("skipped", "received_box", "paused", "opened_ticket", "invited_friend")


def _dated(column: str, first: dt.date, last: dt.date) -> Column:
    """Whether a date or timestamp lies on one of the days; a plain range, so that scans use it."""
    return (F.col(column) >= F.lit(first)) & (F.col(column) < F.lit(last + dt.timedelta(days=1)))


def _eligible(t: SourceTables, dates: Calendar) -> DataFrame:
    return eligible_members(t.members, t.subscription_events, t.menu_boxes, t.member_discounts,
                            dates).select(CUTOFF, USER)


def extract_fold_features(t: SourceTables, dates: Calendar = FOLD_DATES,
                          width: int = INPUT_WIDTH_DAYS) -> DataFrame:
    """Eight measures of each eligible member over the ``width`` days up to each date, both ends in.

    Every source is first reduced to one row per member and day, and only those rows are copied
    to the dates whose span holds them.  Without rows, counts and sums are 0 and the mean is null.
    """
    first, last = dates.first - dt.timedelta(days=width), dates.last

    def spans(daily: DataFrame, sums: list[str]) -> DataFrame:
        return trailing_totals(daily, [USER], "day", "day", width, dates, sums=sums)

    shipped = F.col("status") == "shipped"
    boxes = (t.menu_boxes.where(_dated("delivery_date", first, last)
                                & F.col("status").isin("shipped", "canceled"))
             .groupBy(USER, F.col("delivery_date").alias("day"))
             .agg(F.count_if(shipped).alias("boxes_shipped"),
                  F.count_if(~shipped).alias("boxes_skipped"),
                  F.sum(F.when(shipped, F.col("gov"))).alias("box_value")))
    active = (member_events(t.track_events, t.members, _dated("client_timestamp", first, last),
                            [F.to_date("client_timestamp").alias("day")])
              .select(USER, "day").distinct().withColumn("days_active", F.lit(1)))
    written = (t.reviews.where(_dated("created_at", first, last))
               .groupBy(F.col("user_id").alias("external_id"),
                        F.to_date("created_at").alias("day"))
               .agg(F.count("*").alias("reviews_written"), F.sum("value").alias("_stars"),
                    F.count("value").alias("_rated"))
               .join(t.members.select("external_id", USER), "external_id").drop("external_id"))
    # Repeated rows of a ticket are one ticket.
    tickets = (t.service_logs.where(_dated("logged_at", first, last))
               .select(USER, F.to_date("logged_at").alias("day"), "service_log_id").distinct()
               .groupBy(USER, "day").agg(F.count("service_log_id").alias("tickets")))
    credit = (t.credit_events.where(_dated("created_at", first, last)
                                    & (F.col("balance_change") > 0))
              .groupBy(F.col("user_id").alias(USER), F.to_date("created_at").alias("day"))
              .agg(F.sum("balance_change").alias("credit_issued")))
    blocks = [spans(boxes, ["boxes_shipped", "boxes_skipped", "box_value"]),
              spans(active, ["days_active"]),
              spans(written, ["reviews_written", "_stars", "_rated"]),
              spans(tickets, ["tickets"]), spans(credit, ["credit_issued"])]
    values = {c: F.coalesce(c, F.lit(0)).cast(MONEY if c in ("box_value", "credit_issued")
                                              else "bigint") for c in FEATURES}
    values["mean_stars"] = F.try_divide(F.col("_stars").cast("double"), F.col("_rated"))
    return left_join_all(_eligible(t, dates), blocks, [CUTOFF, USER]).select(
        F.col(CUTOFF).alias("input_date"), USER, *(v.alias(c) for c, v in values.items()))


def extract_fold_outcomes(t: SourceTables, dates: Calendar = FOLD_DATES,
                          days: int = OUTCOME_DAYS) -> DataFrame:
    """Which behaviours each eligible member showed on the ``days`` days after each date.

    All sources are stacked as (member, day, behaviour) and aggregated together.
    """
    first, last = dates.first + dt.timedelta(days=1), dates.last + dt.timedelta(days=days)

    def shown(rows: DataFrame, user: str, date: str, behaviour: Column) -> DataFrame:
        return (rows.where(_dated(date, first, last))
                .select(F.col(user).alias(USER), F.to_date(date).alias("day"),
                        behaviour.alias("behaviour"))
                .where(F.col("behaviour").isNotNull()))

    status = F.col("status")
    seen = (shown(t.menu_boxes, USER, "delivery_date",
                  F.when(status == "canceled", "skipped").when(status == "shipped", "received_box"))
            .union(shown(t.subscription_events, USER, "subscription_changed_at",
                         F.when(F.col("subscription_status_change_event") == "pause", "paused")))
            .union(shown(t.service_logs, USER, "logged_at", F.lit("opened_ticket")))
            .union(shown(t.referral_invites, "referrer_internal_user_id", "referral_issued_at",
                         F.lit("invited_friend"))))
    weeks = (on_cutoffs_between(seen, F.date_sub("day", days), F.date_sub("day", 1), dates)
             .groupBy(CUTOFF, USER)
             .agg(*(F.bool_or(F.col("behaviour") == b).alias(b) for b in BEHAVIOURS)))
    return _eligible(t, dates).join(weeks, [CUTOFF, USER], "left").select(
        F.col(CUTOFF).alias("input_date"), USER,
        *(F.coalesce(b, F.lit(False)).alias(b) for b in BEHAVIOURS))


def feature_drift(rows: DataFrame, latest: dt.date, features=FEATURES) -> DataFrame:
    """How far each feature's distribution on the date ``latest`` is from that of earlier dates.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic, exact: the largest difference
    between the shares of rows above any value.  Rows are counted per distinct value before they
    are ordered.  Nulls are left out; without values a mean is null, and so is the distance if
    either side has none.
    """
    is_latest = F.col("input_date") == F.lit(latest)
    values = (rows.where(F.col("input_date") <= F.lit(latest))
              .select(is_latest.alias("_latest"),
                      *(F.col(c).cast("double").alias(c) for c in features))
              .unpivot(["_latest"], list(features), "feature", "value")
              .where(F.col("value").isNotNull()))
    counts = values.groupBy("feature", "value").agg(
        F.count_if(~F.col("_latest")).alias("n_earlier"),
        F.count_if(F.col("_latest")).alias("n_latest"))
    sides = ("earlier", "latest")
    totals = counts.groupBy("feature").agg(
        *(F.sum(f"n_{s}").alias(f"all_{s}") for s in sides),
        *(F.sum(F.col("value") * F.col(f"n_{s}")).alias(f"sum_{s}") for s in sides))
    above = totals_above(counts, "value", ["n_earlier", "n_latest"], groups=["feature"])
    # One row per feature.
    ordered = above.join(F.broadcast(totals), "feature")
    shares = [F.try_divide(F.col(f"n_{s}_above").cast("double"), F.col(f"all_{s}")) for s in sides]
    distances = ordered.groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    names = rows.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    return left_join_all(names, [totals, distances], ["feature"]).select(
        "feature", *(F.coalesce(f"all_{s}", F.lit(0)).alias(f"n_{s}") for s in sides),
        *(F.try_divide(f"sum_{s}", f"all_{s}").alias(f"mean_{s}") for s in sides), "distance")


# --------------------------------------------------------------------------- runnable queries

def run_extract_fold_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of the eleven weekly folds."""
    return extract_fold_features(SourceTables(spark, root))


def run_extract_fold_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of the eleven weekly folds."""
    return extract_fold_outcomes(SourceTables(spark, root))


def run_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of the newest fold's features against the ten folds before it."""
    path = f"{run_folder(spark, 'feature_drift')}/features"
    extract_fold_features(SourceTables(spark, root)).write.parquet(path)
    return feature_drift(spark.read.parquet(path), FOLD_DATES.last)


# --------------------------------------------------------------------------- the same in plain SQL

_MEMBERS_SQL = f"""
eligible AS (SELECT fold_end_date AS input_date, internal_user_id
             FROM ({ELIGIBLE_MEMBERS_BY_FOLD_SQL}))"""

EXTRACT_FOLD_FEATURES_SQL = f"""
WITH {_MEMBERS_SQL},
m AS (SELECT e.*, external_id FROM eligible e JOIN members USING (internal_user_id)),
box AS (
  SELECT input_date, e.internal_user_id, count(*) FILTER (status = 'shipped') AS shipped,
    count(*) FILTER (status = 'canceled') AS skipped, sum(gov) FILTER (status = 'shipped') AS worth
  FROM eligible e JOIN menu_boxes b ON b.internal_user_id = e.internal_user_id
    AND delivery_date BETWEEN input_date - 56 AND input_date GROUP BY ALL),
used AS (
  SELECT user_id AS internal_user_id, client_timestamp::DATE AS day
  FROM track_events WHERE platform = 'web'
  UNION
  SELECT internal_user_id, client_timestamp::DATE FROM track_events
  JOIN members ON external_id = external_user_id WHERE platform IN ('ios', 'android')),
act AS (
  SELECT input_date, e.internal_user_id, count(DISTINCT day) AS days
  FROM eligible e JOIN used u ON u.internal_user_id = e.internal_user_id
    AND day BETWEEN input_date - 56 AND input_date GROUP BY ALL),
rev AS (
  SELECT input_date, internal_user_id, count(*) AS written, avg(value) AS stars
  FROM m JOIN reviews ON user_id = external_id
    AND created_at::DATE BETWEEN input_date - 56 AND input_date GROUP BY ALL),
tic AS (
  SELECT input_date, e.internal_user_id, count(DISTINCT service_log_id) AS tickets
  FROM eligible e JOIN service_logs s ON s.internal_user_id = e.internal_user_id
    AND logged_at::DATE BETWEEN input_date - 56 AND input_date GROUP BY ALL),
cre AS (
  SELECT input_date, internal_user_id, sum(balance_change) AS issued
  FROM eligible JOIN credit_events ON user_id = internal_user_id AND balance_change > 0
    AND created_at::DATE BETWEEN input_date - 56 AND input_date GROUP BY ALL)
SELECT input_date, internal_user_id, coalesce(shipped, 0) AS boxes_shipped,
  coalesce(skipped, 0) AS boxes_skipped, coalesce(worth, 0) AS box_value,
  coalesce(days, 0) AS days_active, coalesce(written, 0) AS reviews_written,
  stars AS mean_stars, coalesce(tickets, 0) AS tickets, coalesce(issued, 0) AS credit_issued
FROM eligible LEFT JOIN box USING (input_date, internal_user_id)
LEFT JOIN act USING (input_date, internal_user_id) LEFT JOIN rev USING (input_date, internal_user_id)
LEFT JOIN tic USING (input_date, internal_user_id) LEFT JOIN cre USING (input_date, internal_user_id)
"""

EXTRACT_FOLD_OUTCOMES_SQL = f"""
WITH {_MEMBERS_SQL}
SELECT input_date, internal_user_id,
  EXISTS (SELECT 1 FROM menu_boxes b WHERE b.internal_user_id = e.internal_user_id
    AND status = 'canceled' AND delivery_date BETWEEN input_date + 1 AND input_date + 7) AS skipped,
  EXISTS (SELECT 1 FROM menu_boxes b WHERE b.internal_user_id = e.internal_user_id
    AND status = 'shipped' AND delivery_date BETWEEN input_date + 1 AND input_date + 7)
    AS received_box,
  EXISTS (SELECT 1 FROM subscription_events s WHERE s.internal_user_id = e.internal_user_id
    AND subscription_status_change_event = 'pause'
    AND subscription_changed_at::DATE BETWEEN input_date + 1 AND input_date + 7) AS paused,
  EXISTS (SELECT 1 FROM service_logs l WHERE l.internal_user_id = e.internal_user_id
    AND logged_at::DATE BETWEEN input_date + 1 AND input_date + 7) AS opened_ticket,
  EXISTS (SELECT 1 FROM referral_invites r WHERE referrer_internal_user_id = e.internal_user_id
    AND referral_issued_at::DATE BETWEEN input_date + 1 AND input_date + 7) AS invited_friend
FROM eligible e
"""

FEATURE_DRIFT_SQL = f"""
WITH rows AS ({EXTRACT_FOLD_FEATURES_SQL}),
wide AS (SELECT input_date, {", ".join(f"{c}::DOUBLE AS {c}" for c in FEATURES)} FROM rows),
v AS (SELECT feature, value, input_date = DATE '{FOLD_DATES.last}' AS latest
      FROM (UNPIVOT wide ON {", ".join(FEATURES)} INTO NAME feature VALUE value)),
shares AS (
  SELECT feature, abs(
    count(*) FILTER (latest) OVER upto / count(*) FILTER (latest) OVER total
    - count(*) FILTER (NOT latest) OVER upto / count(*) FILTER (NOT latest) OVER total) AS apart
  FROM v WINDOW upto AS (PARTITION BY feature ORDER BY value), total AS (PARTITION BY feature))
SELECT f.feature, count(v.value) FILTER (NOT latest) AS n_earlier,
  count(v.value) FILTER (latest) AS n_latest, avg(v.value) FILTER (NOT latest) AS mean_earlier,
  avg(v.value) FILTER (latest) AS mean_latest,
  (SELECT max(apart) FROM shares s WHERE s.feature = f.feature) AS distance
FROM (SELECT unnest([{", ".join(f"'{c}'" for c in FEATURES)}]) AS feature) f
LEFT JOIN v ON v.feature = f.feature GROUP BY f.feature
"""
