"""Feature blocks over engagement: tastes, referrals, ratings, credits, service issues, app use.

Events are first reduced to one row per key and day (or per distinct item),
so the clickstream's hot household account costs a few hundred rows after
the map-side combine, and then carried across cutoffs by
:mod:`churnlens.operators.asof`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import json_text, quoted_token
from churnlens.operators.asof import (
    CUTOFF, Calendar, first_of, horizon_totals, latest_values, lifetime_totals)
from churnlens.plans.calendar import ACTIVITY_FLOOR, WEEKLY_CUTOFFS, WEEKLY_CUTOFFS_SQL
from churnlens.sources.tables import SourceTables

USER = "internal_user_id"
WEEK_DAYS = 7
MONTH_DAYS = 28
HORIZONS = {"_week": WEEK_DAYS, "_month": MONTH_DAYS}

# Taste tags that become dislike flags, as written in preference updates.
DISLIKE_TOKENS = ("beef", "fish", "lamb", "pork", "poultry", "shellfish", "vegetarian")
TASTE_EVENT = "Taste Preferences Updated"

# Credit event types by credit group.
CX_CREDIT_TYPES = ("User::ServiceLog", "ReplacementCreditIssuance")
MARKETING_CREDIT_TYPES = ("User::PromoRedemption", "LoyaltyMarketingEvent",
                          "PromotionalCreditIssuance")
REFERRAL_CREDIT_TYPES = ("ReferralConversion",)

# The fourteen service-issue groups that get their own columns.
ISSUE_STEMS = ("delivery_not_received", "delivery_late", "box_damaged", "box_changes",
               "product_help", "payment_error", "food_safety", "nutrition_ingredient",
               "spoiled_ingredient", "missing_ingredient", "missing_meal",
               "culinary_confusion", "poor_value", "culinary_taste")

# Page visits per platform: (platform, event name).
VISIT_EVENTS = (("web", "Page Viewed"), ("ios", "Screen Viewed"), ("android", "Screen Viewed"))

# Box actions per platform: (platform, event name, action).
ACTION_EVENTS = (
    ("web", "Skipped Box", "skip"),
    ("web", "Unskipped Box", "unskip"),
    ("web", "Box Recipes Changed", "change"),
    ("ios", "Tapped skip week button", "skip"),
    ("ios", "Skipped a week from the Feed", "skip"),
    ("ios", "Tapped the skip button in the feature tour", "skip"),
    ("ios", "Unskipped a week from the Feed", "unskip"),
    ("ios", "Selected another recipe while editing a box", "change"),
    ("android", 'Tapped "Skip Week" on Upcoming Home', "skip"),
    ("android", 'Tapped "Unskip Week" on Upcoming Home', "unskip"),
    ("android", 'Tapped Swap in My Box on Upcoming Modify Box', "change"),
)


def _one_if(cond: Column) -> Column:
    return F.when(cond, F.lit(1).cast("bigint"))


def _since(ts: str, floor: dt.date | None) -> Column:
    return F.lit(True) if floor is None else F.to_date(ts) >= F.lit(floor)


# --------------------------------------------------------------------------- preferences

def preference_flags(track_events: DataFrame, cal: Calendar) -> DataFrame:
    """Seven dislike flags from each member's latest web taste update on or before T.

    Ties at the latest instant are resolved by OR-ing the flags.
    """
    disliked = json_text("properties", "new_dislikes")
    names = [f"dislikes_{t}" for t in DISLIKE_TOKENS]
    updates = (track_events
               .where((F.col("event") == TASTE_EVENT) & F.col("user_id").isNotNull())
               .groupBy(F.col("user_id").alias(USER), "client_timestamp")
               .agg(*[F.bool_or(quoted_token(disliked, t)).alias(n)
                      for t, n in zip(DISLIKE_TOKENS, names)]))
    latest = latest_values(updates, [USER], "client_timestamp", cal, names)
    return latest.select(CUTOFF, USER, *[F.coalesce(n, F.lit(False)).alias(n) for n in names])


# --------------------------------------------------------------------------- referrals

def referral_features(referral_invites: DataFrame, cal: Calendar) -> DataFrame:
    """Invites issued, sent and redeemed by T: in total, in the last week and the last month.

    Each invite contributes up to three facts: issued on its issue date, sent
    and redeemed from the later of the issue date and that event's date (an
    invite counts only once issued), with the horizon measured on the
    event's own date.
    """
    issued = F.to_date("referral_issued_at")
    sent, converted = F.to_date("sent_at"), F.to_date("converted_at")
    one = F.lit(1).cast("bigint")
    none = F.lit(None).cast("bigint")

    def fact(start, anchor, e, s, r):
        return F.struct(start.alias("start"), anchor.alias("anchor"),
                        e.alias("earned"), s.alias("sent"), r.alias("redeemed"))

    facts = referral_invites.select(
        F.col("referrer_internal_user_id").alias(USER),
        F.explode(F.array(
            fact(issued, issued, one, none, none),
            fact(F.when(sent.isNotNull(), F.greatest(issued, sent)), sent, none, one, none),
            fact(F.when(converted.isNotNull(), F.greatest(issued, converted)), converted,
                 none, none, one))).alias("f"))
    facts = facts.select(USER, "f.*").where(F.col("start").isNotNull())
    measures = ["earned", "sent", "redeemed"]
    out = horizon_totals(facts, [USER], "start", cal, HORIZONS, measures, anchor="anchor", sums=measures)
    cols = [F.coalesce(m, F.lit(0)).cast("bigint").alias(f"referrals_{m}_total")
            for m in measures]
    for h in ("week", "month"):
        cols += [F.col(f"{m}_{h}").alias(f"referrals_{m}_{h}") for m in measures]
    return out.where(F.col("earned").isNotNull()).select(CUTOFF, USER, *cols)


# --------------------------------------------------------------------------- ratings

_STARS = ("one", "two", "three", "four", "five")


def rating_features(reviews: DataFrame, members: DataFrame, cal: Calendar,
                    floor: dt.date = ACTIVITY_FLOOR) -> DataFrame:
    """Star, rating and written-review counts per member since ``floor``, by horizon and source.

    Reviews carry the member's external id; they are reduced to one row per
    (external id, day) before the id is mapped, so the mapping join moves
    daily totals rather than reviews.
    """
    value, notes, source = F.col("value"), F.col("notes"), F.col("source")
    stars = [f"{s}_star_count" for s in _STARS]
    daily_cols = (
        [F.sum(_one_if(value == k + 1)).alias(n) for k, n in enumerate(stars)]
        + [F.count(F.lit(1)).alias("total_rating_count"),
           F.count(notes).alias("total_review_count"),
           F.count_if(value.isNotNull() & (source == "website")).alias("total_star_ratings_on_website"),
           F.count_if(value.isNotNull() & (source == "mobile")).alias("total_star_ratings_on_mobile"),
           F.count_if(notes.isNotNull() & (source == "website")).alias("total_reviews_on_website"),
           F.count_if(notes.isNotNull() & (source == "mobile")).alias("total_reviews_on_mobile")])
    daily = (reviews.where(_since("created_at", floor) & F.col("user_id").isNotNull())
             .groupBy("user_id", F.to_date("created_at").alias("day"))
             .agg(*daily_cols))
    ids = members.select(F.col("external_id").alias("user_id"), USER)
    facts = daily.join(ids, "user_id").drop("user_id")
    horizon = stars + ["total_rating_count", "total_review_count"]
    lifetime = horizon + ["total_star_ratings_on_website", "total_star_ratings_on_mobile",
                          "total_reviews_on_website", "total_reviews_on_mobile"]
    out = horizon_totals(facts, [USER], "day", cal, HORIZONS, horizon, sums=lifetime)

    def star(n):
        return F.when(F.col(n) > 0, F.col(n)).cast("bigint")

    cols = [star(n).alias(f"{n}_total") for n in stars]
    cols += [F.col("total_rating_count").cast("bigint"),
             F.col("total_review_count").cast("bigint")]
    cols += [F.col(n).cast("bigint") for n in lifetime[len(horizon):]]
    for h in ("week", "month"):
        cols += [star(f"{n}_{h}").alias(f"{n}_{h}") for n in stars]
        cols += [F.col(f"total_rating_count_{h}").cast("bigint"),
                 F.coalesce(f"total_review_count_{h}", F.lit(0)).cast("bigint")
                 .alias(f"total_review_count_{h}")]
    return out.select(CUTOFF, USER, *cols)


# --------------------------------------------------------------------------- credits

def credit_features(credit_events: DataFrame, cal: Calendar,
                    floor: dt.date = ACTIVITY_FLOOR) -> DataFrame:
    """Positive credit issued since ``floor``: service, marketing and referral, with horizons."""
    amount, kind = F.col("balance_change"), F.col("event_type")
    groups = {"cx": CX_CREDIT_TYPES, "marketing": MARKETING_CREDIT_TYPES,
              "referral": REFERRAL_CREDIT_TYPES}
    daily = (credit_events.where(_since("created_at", floor) & (amount > 0))
             .groupBy(F.col("user_id").alias(USER), F.to_date("created_at").alias("day"))
             .agg(*[F.sum(F.when(kind.isin(list(types)), amount)).alias(g)
                    for g, types in groups.items()]))
    out = horizon_totals(daily, [USER], "day", cal, HORIZONS, ["cx", "marketing"], sums=[*groups])
    money = "decimal(28,2)"
    return out.select(
        CUTOFF, USER,
        F.col("cx").cast(money).alias("total_cx_credit_issued"),
        F.col("cx_week").cast(money).alias("total_cx_credit_issued_week"),
        F.col("cx_month").cast(money).alias("total_cx_credit_issued_month"),
        F.col("marketing").cast(money).alias("total_marketing_credit_issued"),
        F.col("marketing_week").cast(money).alias("total_marketing_credit_issued_week"),
        F.col("marketing_month").cast(money).alias("total_marketing_credit_issued_month"),
        F.col("referral").cast(money).alias("total_referral_credit_issued"))


# --------------------------------------------------------------------------- service issues

def service_issue_features(service_logs: DataFrame, issue_groups: DataFrame, cal: Calendar,
                           floor: dt.date = ACTIVITY_FLOOR) -> DataFrame:
    """Boxes with issues and fourteen issue-group counts since ``floor``: lifetime, month, week."""
    lookup = issue_groups.select(F.col("reported_issue").alias("_issue"), "issue_feature")
    logs = (service_logs.where(_since("logged_at", floor))
            .join(lookup, F.lower("reported_issue") == F.col("_issue"))
            .select(USER, "internal_menu_order_id", "issue_feature",
                    F.to_date("logged_at").alias("day")))
    feature, box = F.col("issue_feature"), F.col("internal_menu_order_id")
    first_of_box = first_of([USER, "internal_menu_order_id"], box.isNotNull(), "day")
    facts = logs.select(USER, "day", "internal_menu_order_id",
                        _one_if(first_of_box).alias("boxes_with_issues"),
                        *[_one_if(feature == s).alias(s) for s in ISSUE_STEMS])
    out = horizon_totals(facts, [USER], "day", cal, HORIZONS, ISSUE_STEMS,
                         {"boxes_with_issues": "internal_menu_order_id"},
                         sums=["boxes_with_issues", *ISSUE_STEMS])

    def count(name):
        return F.coalesce(F.col(name), F.lit(0)).cast("bigint")

    cols = []
    for h, suffix in (("lifetime", ""), ("month", "_month"), ("week", "_week")):
        cols.append(count(f"boxes_with_issues{suffix}").alias(f"boxes_with_issues_{h}"))
    for s in ISSUE_STEMS:
        for h, suffix in (("lifetime", ""), ("month", "_month"), ("week", "_week")):
            cols.append(count(f"{s}{suffix}").alias(f"{s}_{h}"))
    return out.select(CUTOFF, USER, *cols)


# --------------------------------------------------------------------------- app and web use

def member_events(track_events: DataFrame, members: DataFrame, keep: Column,
                  columns: list[Column],
                  reduce: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Clickstream rows credited to members: web rows by user id, app rows by external id.

    ``keep`` filters rows and ``columns`` are reduced to distinct values per
    platform before the app rows' external ids are mapped, so the id join
    moves distinct (id, day, ...) rows, not raw events.  ``reduce``, if given,
    aggregates those distinct rows further before the join; it must keep the
    ``platform``, ``_uid`` and ``_xid`` columns.
    """
    web = F.col("platform") == "web"
    app = F.col("platform").isin("ios", "android")
    rows = track_events.where(keep & ((web & F.col("user_id").isNotNull())
                                      | (app & F.col("external_user_id").isNotNull())))
    reduced = rows.select(
        "platform",
        F.when(web, F.col("user_id")).alias("_uid"),
        F.when(app, F.col("external_user_id")).alias("_xid"),
        *columns).distinct()
    if reduce is not None:
        reduced = reduce(reduced)
    ids = members.select(F.col("external_id").alias("_xid"), F.col(USER).alias("_mapped"))
    web_part = (reduced.where(web)
                .withColumn(USER, F.col("_uid")).drop("_uid", "_xid"))
    app_part = (reduced.where(app).join(ids, "_xid")
                .withColumn(USER, F.col("_mapped")).drop("_uid", "_xid", "_mapped"))
    return web_part.unionByName(app_part)


def _visits_filter(floor: dt.date | None) -> Column:
    visit = F.lit(False)
    for platform, event in VISIT_EVENTS:
        visit = visit | ((F.col("platform") == platform) & (F.col("event") == event))
    return visit & _since("client_timestamp", floor)


def browse_activity(track_events: DataFrame, members: DataFrame, cal: Calendar,
                    floor: dt.date = ACTIVITY_FLOOR) -> DataFrame:
    """Distinct visit days and days since the last visit, per member and platform since ``floor``."""
    visits = member_events(track_events, members, _visits_filter(floor),
                           [F.to_date("client_timestamp").alias("day")])
    facts = visits.select(USER, "platform", "day", F.lit(1).cast("bigint").alias("num_days_active"),
                          F.col("day").alias("_last"))
    out = lifetime_totals(facts, [USER, "platform"], "day", cal,
                          sums=["num_days_active"], maxs=["_last"])
    return out.select(CUTOFF, USER, "platform", "num_days_active",
                      F.datediff(F.col(CUTOFF), F.col("_last")).alias("days_since_last_visit"))


def _action_of() -> Column:
    action = None
    for platform, event, name in ACTION_EVENTS:
        cond = (F.col("platform") == platform) & (F.col("event") == event)
        action = F.when(cond, F.lit(name)) if action is None else action.when(cond, F.lit(name))
    return action


def action_activity(track_events: DataFrame, members: DataFrame, cal: Calendar,
                    floor: dt.date = ACTIVITY_FLOOR) -> DataFrame:
    """Skips, unskips and recipe changes per member and platform, as distinct event instants."""
    action = _action_of()
    a = F.col("action")

    def per_day(instants: DataFrame) -> DataFrame:
        # Counting the distinct instants per account and day before the id
        # join keeps a very active account from sending one row per event.
        return (instants.groupBy("platform", "_uid", "_xid",
                                 F.to_date("client_timestamp").alias("day"))
                .agg(F.count_if(a == "skip").alias("num_skips"),
                     F.count_if(a == "unskip").alias("num_unskips"),
                     F.count_if(a == "change").alias("num_recipe_changes")))

    names = ["num_skips", "num_unskips", "num_recipe_changes"]
    facts = member_events(track_events, members,
                          action.isNotNull() & _since("client_timestamp", floor),
                          [action.alias("action"), F.col("client_timestamp")], per_day)
    out = lifetime_totals(facts, [USER, "platform"], "day", cal, sums=names)
    return out.select(CUTOFF, USER, "platform",
                      *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names])


# --------------------------------------------------------------------------- traits

def acquisition_traits(members: DataFrame) -> DataFrame:
    """E-mail domain, prospect source, referral state and first/last marketing medium."""
    from churnlens.functions import email_domain
    return members.select(
        USER, email_domain("email").alias("email_domain"), "prospect_source_domain",
        F.col("who_referred_me").isNotNull().alias("referral_state"),
        "first_hit_utm_medium", "last_hit_utm_medium")


def state_trait_event(members: DataFrame, subscription_events: DataFrame,
                      credit_events: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per member at one cutoff: latest state, first-seen trait, and summed credit events.

    State: the subscription event of the latest row on or before the cutoff
    (smallest text among tied rows).  Trait: the first-hit marketing medium.
    Events: earliest credit time, credit total and number of credit rows.
    """
    upto = F.lit(cutoff)
    per_instant = (subscription_events
                   .where(F.to_date("subscription_changed_at") <= upto)
                   .groupBy(USER, "subscription_changed_at")
                   .agg(F.min("subscription_status_change_event").alias("_event")))
    state = per_instant.groupBy(USER).agg(
        F.max_by("_event", "subscription_changed_at").alias("latest_status"))
    credits = (credit_events.where(F.to_date("created_at") <= upto)
               .groupBy(F.col("user_id").alias(USER))
               .agg(F.min("created_at").alias("first_credit_at"),
                    F.sum("balance_change").alias("credit_total"),
                    F.count(F.lit(1)).alias("credit_events")))
    return (members.select(USER, F.col("first_hit_utm_medium").alias("first_utm_medium"))
            .join(state, USER, "left").join(credits, USER, "left")
            .select(USER, "latest_status", "first_utm_medium", "first_credit_at",
                    F.col("credit_total").cast("decimal(28,2)"),
                    F.coalesce("credit_events", F.lit(0)).cast("bigint").alias("credit_events")))


# --------------------------------------------------------------------------- runnable queries

# Single cutoff of the per-member state/trait/event roll-up: the newest weekly input date.
ROLLUP_CUTOFF = WEEKLY_CUTOFFS.last


def run_preference_flags(spark: SparkSession, root: str) -> DataFrame:
    return preference_flags(SourceTables(spark, root).track_events, WEEKLY_CUTOFFS)


def run_referral_features(spark: SparkSession, root: str) -> DataFrame:
    return referral_features(SourceTables(spark, root).referral_invites, WEEKLY_CUTOFFS)


def run_rating_features(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return rating_features(t.reviews, t.members, WEEKLY_CUTOFFS)


def run_credit_features(spark: SparkSession, root: str) -> DataFrame:
    return credit_features(SourceTables(spark, root).credit_events, WEEKLY_CUTOFFS)


def run_service_issue_features(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return service_issue_features(t.service_logs, t.issue_groups, WEEKLY_CUTOFFS)


def run_browse_activity(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return browse_activity(t.track_events, t.members, WEEKLY_CUTOFFS)


def run_action_activity(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return action_activity(t.track_events, t.members, WEEKLY_CUTOFFS)


def run_acquisition_traits(spark: SparkSession, root: str) -> DataFrame:
    return acquisition_traits(SourceTables(spark, root).members)


def run_state_trait_event(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return state_trait_event(t.members, t.subscription_events, t.credit_events, ROLLUP_CUTOFF)


# --------------------------------------------------------------------------- reference SQL

PREFERENCE_FLAGS_SQL = f"""
WITH cutoffs AS ({WEEKLY_CUTOFFS_SQL}),
e AS (
  SELECT c.cutoff, t.user_id, t.client_timestamp,
    coalesce(CASE WHEN json_valid(t.properties)
             THEN CAST(json_extract(t.properties, '$.new_dislikes') AS VARCHAR) END, '') AS s
  FROM track_events t JOIN cutoffs c ON CAST(t.client_timestamp AS DATE) <= c.cutoff
  WHERE t.event = 'Taste Preferences Updated' AND t.user_id IS NOT NULL),
mx AS (SELECT cutoff, user_id, max(client_timestamp) AS ts FROM e GROUP BY 1, 2)
SELECT e.cutoff, e.user_id AS internal_user_id,
  {", ".join(f"bool_or(contains(e.s, '\"{t}\"')) AS dislikes_{t}" for t in DISLIKE_TOKENS)}
FROM e JOIN mx ON e.cutoff = mx.cutoff AND e.user_id = mx.user_id AND e.client_timestamp = mx.ts
GROUP BY 1, 2
"""

REFERRAL_FEATURES_SQL = f"""
WITH cutoffs AS ({WEEKLY_CUTOFFS_SQL}),
r AS (
  SELECT c.cutoff, i.referrer_internal_user_id AS internal_user_id,
    CAST(i.referral_issued_at AS DATE) AS di, CAST(i.sent_at AS DATE) AS ds,
    CAST(i.converted_at AS DATE) AS dc
  FROM referral_invites i JOIN cutoffs c ON CAST(i.referral_issued_at AS DATE) <= c.cutoff)
SELECT cutoff, internal_user_id,
  count(*) AS referrals_earned_total,
  count(CASE WHEN ds <= cutoff THEN 1 END) AS referrals_sent_total,
  count(CASE WHEN dc <= cutoff THEN 1 END) AS referrals_redeemed_total,
  sum(CASE WHEN di >= cutoff - 7 THEN 1 END) AS referrals_earned_week,
  sum(CASE WHEN ds <= cutoff AND ds >= cutoff - 7 THEN 1 END) AS referrals_sent_week,
  sum(CASE WHEN dc <= cutoff AND dc >= cutoff - 7 THEN 1 END) AS referrals_redeemed_week,
  sum(CASE WHEN di >= cutoff - 28 THEN 1 END) AS referrals_earned_month,
  sum(CASE WHEN ds <= cutoff AND ds >= cutoff - 28 THEN 1 END) AS referrals_sent_month,
  sum(CASE WHEN dc <= cutoff AND dc >= cutoff - 28 THEN 1 END) AS referrals_redeemed_month
FROM r GROUP BY 1, 2
"""


def _rating_horizon(suffix: str, days: int | None) -> str:
    cond = "" if days is None else f" AND d >= cutoff - {days}"
    stars = ", ".join(
        f"sum(CASE WHEN value = {k + 1}{cond} THEN 1 END) AS {s}_star_count_{suffix}"
        for k, s in enumerate(_STARS))
    if days is None:
        return stars + ", count(*) AS total_rating_count, count(notes) AS total_review_count"
    return (stars + f", sum(CASE WHEN true{cond} THEN 1 END) AS total_rating_count_{suffix}"
            f", count(CASE WHEN notes IS NOT NULL{cond} THEN 1 END) AS total_review_count_{suffix}")


RATING_FEATURES_SQL = f"""
WITH cutoffs AS ({WEEKLY_CUTOFFS_SQL}),
r AS (
  SELECT c.cutoff, m.internal_user_id, v.value, v.source, v.notes,
         CAST(v.created_at AS DATE) AS d
  FROM reviews v JOIN members m ON m.external_id = v.user_id
  JOIN cutoffs c ON CAST(v.created_at AS DATE) BETWEEN DATE '2017-01-01' AND c.cutoff)
SELECT cutoff, internal_user_id,
  {_rating_horizon("total", None)},
  count(CASE WHEN value IS NOT NULL AND source = 'website' THEN 1 END) AS total_star_ratings_on_website,
  count(CASE WHEN value IS NOT NULL AND source = 'mobile' THEN 1 END) AS total_star_ratings_on_mobile,
  count(CASE WHEN notes IS NOT NULL AND source = 'website' THEN 1 END) AS total_reviews_on_website,
  count(CASE WHEN notes IS NOT NULL AND source = 'mobile' THEN 1 END) AS total_reviews_on_mobile,
  {_rating_horizon("week", 7)},
  {_rating_horizon("month", 28)}
FROM r GROUP BY 1, 2
"""


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


CREDIT_FEATURES_SQL = f"""
WITH cutoffs AS ({WEEKLY_CUTOFFS_SQL}),
e AS (
  SELECT c.cutoff, x.user_id AS internal_user_id, x.event_type, x.balance_change,
         CAST(x.created_at AS DATE) AS d
  FROM credit_events x
  JOIN cutoffs c ON CAST(x.created_at AS DATE) BETWEEN DATE '2017-01-01' AND c.cutoff
  WHERE x.balance_change > 0)
SELECT cutoff, internal_user_id,
  sum(CASE WHEN event_type IN {_in(CX_CREDIT_TYPES)} THEN balance_change END) AS total_cx_credit_issued,
  sum(CASE WHEN event_type IN {_in(CX_CREDIT_TYPES)} AND d >= cutoff - 7 THEN balance_change END)
    AS total_cx_credit_issued_week,
  sum(CASE WHEN event_type IN {_in(CX_CREDIT_TYPES)} AND d >= cutoff - 28 THEN balance_change END)
    AS total_cx_credit_issued_month,
  sum(CASE WHEN event_type IN {_in(MARKETING_CREDIT_TYPES)} THEN balance_change END)
    AS total_marketing_credit_issued,
  sum(CASE WHEN event_type IN {_in(MARKETING_CREDIT_TYPES)} AND d >= cutoff - 7 THEN balance_change END)
    AS total_marketing_credit_issued_week,
  sum(CASE WHEN event_type IN {_in(MARKETING_CREDIT_TYPES)} AND d >= cutoff - 28 THEN balance_change END)
    AS total_marketing_credit_issued_month,
  sum(CASE WHEN event_type IN {_in(REFERRAL_CREDIT_TYPES)} THEN balance_change END)
    AS total_referral_credit_issued
FROM e GROUP BY 1, 2
"""


def _issue_columns() -> str:
    parts = []
    horizons = (("lifetime", ""), ("month", " AND cutoff - d <= 28"), ("week", " AND cutoff - d <= 7"))
    for h, cond in horizons:
        parts.append(f"count(DISTINCT CASE WHEN true{cond} THEN internal_menu_order_id END)"
                     f" AS boxes_with_issues_{h}")
    for s in ISSUE_STEMS:
        for h, cond in horizons:
            parts.append(f"count(CASE WHEN issue_feature = '{s}'{cond} THEN 1 END) AS {s}_{h}")
    return ",\n  ".join(parts)


SERVICE_ISSUE_FEATURES_SQL = f"""
WITH cutoffs AS ({WEEKLY_CUTOFFS_SQL}),
l AS (
  SELECT c.cutoff, s.internal_user_id, s.internal_menu_order_id, g.issue_feature,
         CAST(s.logged_at AS DATE) AS d
  FROM service_logs s JOIN issue_groups g ON lower(s.reported_issue) = g.reported_issue
  JOIN cutoffs c ON CAST(s.logged_at AS DATE) BETWEEN DATE '2017-01-01' AND c.cutoff)
SELECT cutoff, internal_user_id,
  {_issue_columns()}
FROM l GROUP BY 1, 2
"""

BROWSE_ACTIVITY_SQL = f"""
WITH cutoffs AS ({WEEKLY_CUTOFFS_SQL}),
v AS (
  SELECT t.user_id AS internal_user_id, t.platform, CAST(t.client_timestamp AS DATE) AS d
  FROM track_events t
  WHERE t.platform = 'web' AND t.event = 'Page Viewed' AND t.user_id IS NOT NULL
  UNION ALL
  SELECT m.internal_user_id, t.platform, CAST(t.client_timestamp AS DATE) AS d
  FROM track_events t JOIN members m ON m.external_id = t.external_user_id
  WHERE t.platform IN ('ios', 'android') AND t.event = 'Screen Viewed')
SELECT c.cutoff, v.internal_user_id, v.platform, count(DISTINCT v.d) AS num_days_active,
       CAST(c.cutoff - max(v.d) AS INTEGER) AS days_since_last_visit
FROM v JOIN cutoffs c ON v.d BETWEEN DATE '2017-01-01' AND c.cutoff
GROUP BY 1, 2, 3
"""

_ACTION_VALUES = ", ".join(
    "('{}', '{}', '{}')".format(p, e.replace("'", "''"), a) for p, e, a in ACTION_EVENTS)

ACTION_ACTIVITY_SQL = f"""
WITH cutoffs AS ({WEEKLY_CUTOFFS_SQL}),
names(platform, event, action) AS (VALUES {_ACTION_VALUES}),
a AS (
  SELECT t.user_id AS internal_user_id, t.platform, n.action, t.client_timestamp
  FROM track_events t JOIN names n ON n.platform = t.platform AND n.event = t.event
  WHERE t.platform = 'web' AND t.user_id IS NOT NULL
  UNION ALL
  SELECT m.internal_user_id, t.platform, n.action, t.client_timestamp
  FROM track_events t JOIN names n ON n.platform = t.platform AND n.event = t.event
  JOIN members m ON m.external_id = t.external_user_id
  WHERE t.platform IN ('ios', 'android'))
SELECT c.cutoff, a.internal_user_id, a.platform,
  count(DISTINCT CASE WHEN action = 'skip' THEN client_timestamp END) AS num_skips,
  count(DISTINCT CASE WHEN action = 'unskip' THEN client_timestamp END) AS num_unskips,
  count(DISTINCT CASE WHEN action = 'change' THEN client_timestamp END) AS num_recipe_changes
FROM a JOIN cutoffs c
  ON CAST(a.client_timestamp AS DATE) BETWEEN DATE '2017-01-01' AND c.cutoff
GROUP BY 1, 2, 3
"""

ACQUISITION_TRAITS_SQL = """
SELECT internal_user_id, split_part(email, '@', 2) AS email_domain, prospect_source_domain,
       who_referred_me IS NOT NULL AS referral_state, first_hit_utm_medium, last_hit_utm_medium
FROM members
"""

STATE_TRAIT_EVENT_SQL = f"""
WITH e AS (
  SELECT * FROM subscription_events
  WHERE CAST(subscription_changed_at AS DATE) <= DATE '{ROLLUP_CUTOFF.isoformat()}'),
mx AS (SELECT internal_user_id, max(subscription_changed_at) AS ts FROM e GROUP BY 1),
st AS (
  SELECT e.internal_user_id, min(e.subscription_status_change_event) AS latest_status
  FROM e JOIN mx ON e.internal_user_id = mx.internal_user_id AND e.subscription_changed_at = mx.ts
  GROUP BY 1),
cr AS (
  SELECT user_id, min(created_at) AS first_credit_at, sum(balance_change) AS credit_total,
         count(*) AS credit_events
  FROM credit_events WHERE CAST(created_at AS DATE) <= DATE '{ROLLUP_CUTOFF.isoformat()}'
  GROUP BY 1)
SELECT m.internal_user_id, st.latest_status, m.first_hit_utm_medium AS first_utm_medium,
       cr.first_credit_at, cr.credit_total, coalesce(cr.credit_events, 0) AS credit_events
FROM members m LEFT JOIN st ON st.internal_user_id = m.internal_user_id
LEFT JOIN cr ON cr.user_id = m.internal_user_id
"""
