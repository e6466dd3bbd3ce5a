"""The member feature snapshot: 173 columns per member and cutoff, and the jobs around it.

``feature_snapshot`` joins every feature block onto the snapshot members.
All blocks are keyed by (cutoff, internal_user_id) and computed for the whole
calendar at once, so a weekly panel of many cutoffs reads the sources no more
often than a single date does.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.asof import CUTOFF, Calendar
from churnlens.plans import cohorts
from churnlens.plans.calendar import (
    FOLD_OFFSET_DAYS, LABEL_FOLDS, LAST_OUTCOME_DATE, WEEKLY_CUTOFFS, weekly_input_dates)
from churnlens.plans.features import activity, boxes
from churnlens.plans.features.payment import payment_card
from churnlens.session import run_folder
from churnlens.sources.snapshots import read_snapshots, write_snapshots
from churnlens.sources.tables import SourceTables

USER = "internal_user_id"
KEYS = [CUTOFF, USER]

TENURE = ["days_from_email_submission_to_first_delivery",
          "days_from_account_creation_to_first_delivery",
          "days_from_accepting_terms_to_first_delivery",
          "days_from_conversion_to_first_delivery", "days_from_most_recent_delivery"]
TRAITS = ["email_domain", "preferred_delivery_day", "city", "state", "prospect_source_domain",
          "referral_state", "first_hit_utm_medium", "last_hit_utm_medium", "card_type"]
EARLY = ["num_boxes_first_4_weeks", "ordered_week_4"]
ORDERS = ["num_deliveries", "num_canceled_orders", "num_addresses_delivered", "avg_transit_time",
          "total_gov", "avg_gov", "total_subscription_plates", "total_dessert_plates",
          "avg_plates_per_box", "num_2_serving_boxes", "num_3_serving_boxes",
          "num_4_serving_boxes", "num_deliveries_month", "num_canceled_orders_month",
          "num_addresses_delivered_month", "total_gov_month", "avg_gov_month",
          "total_dessert_plates_month"]
RECIPES = ["total_recipes_ordered", "distinct_recipes_ordered", "avg_portion_price"]
DISLIKES = [f"dislikes_{t}" for t in activity.DISLIKE_TOKENS]
REFERRALS = [f"referrals_{m}_{h}" for h in ("total", "week", "month")
             for m in ("earned", "sent", "redeemed")]
_STARS = ("five", "four", "three", "two", "one")
RATINGS = ([f"{s}_star_count_total" for s in _STARS]
           + ["total_rating_count", "total_star_ratings_on_website", "total_star_ratings_on_mobile",
              "total_reviews_on_website", "total_reviews_on_mobile", "total_review_count"]
           + [f"{s}_star_count_week" for s in _STARS]
           + ["total_rating_count_week", "total_review_count_week"]
           + [f"{s}_star_count_month" for s in _STARS]
           + ["total_rating_count_month", "total_review_count_month"])
CREDITS = ["total_cx_credit_issued", "total_marketing_credit_issued",
           "total_referral_credit_issued", "total_cx_credit_issued_week",
           "total_marketing_credit_issued_week", "total_cx_credit_issued_month",
           "total_marketing_credit_issued_month"]
ISSUES = [f"{stem}_{h}" for h in ("lifetime", "month", "week")
          for stem in ("boxes_with_issues",) + activity.ISSUE_STEMS]
APP_USE = ["num_days_using_android", "num_days_since_last_android_visit",
           "num_recipe_changes_on_android", "num_skips_on_android", "num_unskips_on_android",
           "num_recipe_changes_on_ios", "num_skips_on_ios", "num_unskips_on_ios"]

# Columns that default to 0 (or false for the dislike flags) when a member has no rows.
DEFAULTED = (["ordered_week_4", "num_canceled_orders", "num_2_serving_boxes",
              "num_3_serving_boxes", "num_4_serving_boxes", "num_deliveries_month",
              "num_canceled_orders_month", "total_gov_month", "avg_gov_month",
              "total_dessert_plates_month", "total_recipes_ordered", "distinct_recipes_ordered"]
             + DISLIKES + REFERRALS + RATINGS + CREDITS + ISSUES + APP_USE)


def census_columns(zip_census: DataFrame) -> list[str]:
    return [c for c in zip_census.columns if c not in ("zip_code", "fips")]


def feature_columns(zip_census: DataFrame) -> list[str]:
    """All snapshot feature names in output order (172 with the standard census table)."""
    return (TENURE + TRAITS + EARLY + ORDERS + RECIPES + DISLIKES + REFERRALS + RATINGS
            + CREDITS + ISSUES + APP_USE + census_columns(zip_census))


def _by_platform(df: DataFrame, renames: dict[str, dict[str, str]]) -> DataFrame:
    """One row per member and cutoff from one per platform; ``renames`` names each platform's columns."""
    platform = F.col("platform")
    return df.where(platform.isin(list(renames))).groupBy(*KEYS).agg(*[
        F.max(F.when(platform == p, F.col(src))).alias(dst)
        for p, columns in renames.items() for src, dst in columns.items()])


def feature_snapshot(t: SourceTables, cal: Calendar,
                     payment_profiles: DataFrame | None = None) -> DataFrame:
    """One row per snapshot member and cutoff with every feature block attached.

    Missing block rows leave nulls, except the columns in ``DEFAULTED``,
    which become 0 or false.  ``payment_profiles`` (user_id, updated_at,
    card_type) is optional; without it ``card_type`` is null.

    One rollup of the boxes gives tenure, orders and default places, and says who had a delivery;
    only the recipes need the boxes once more.
    """
    candidates = cohorts.snapshot_candidates(t.members, t.subscription_events, t.member_discounts, cal)
    # Members with a shipped normal box have both.
    delivered = F.col("first_delivery_date").isNotNull() & F.col("num_boxes_first_4_weeks").isNotNull()
    milestones = t.members.select(USER, "prospect_created_at", "source_created_at", "accepted_terms")
    history = (boxes.box_totals(t.menu_boxes, cal).where(delivered)
               .join(milestones, USER)
               .select(*KEYS, *boxes.tenure_days(), *boxes.early_orders(), *boxes.orders(),
                       *boxes.default_places()))
    history = boxes.with_demographics(history, t.zip_census).drop("zip_code", "fips")
    traits = activity.acquisition_traits(t.members)
    apps = t.track_events.where(F.col("platform") != "web")
    browse = activity.browse_activity(apps, t.members, cal)
    actions = activity.action_activity(apps, t.members, cal)
    blocks = [
        ("inner", history),
        ("left", boxes.recipe_features(t.menu_boxes, t.box_recipes, cal)),
        ("left", activity.preference_flags(t.track_events, cal)),
        ("left", activity.referral_features(t.referral_invites, cal)),
        ("left", activity.rating_features(t.reviews, t.members, cal)),
        ("left", activity.credit_features(t.credit_events, cal)),
        ("left", activity.service_issue_features(t.service_logs, t.issue_groups, cal)),
        ("left", _by_platform(browse, {"android": {
            "num_days_active": "num_days_using_android",
            "days_since_last_visit": "num_days_since_last_android_visit"}})),
        ("left", _by_platform(actions, {p: {
            "num_recipe_changes": f"num_recipe_changes_on_{p}",
            "num_skips": f"num_skips_on_{p}", "num_unskips": f"num_unskips_on_{p}"}
            for p in ("android", "ios")})),
    ]
    if payment_profiles is not None:
        blocks.append(("left", payment_card(payment_profiles, cal)))
    out = candidates.join(traits, USER)
    for how, block in blocks:
        out = out.join(block, KEYS, how)
    if payment_profiles is None:
        out = out.withColumn("card_type", F.lit(None).cast("string"))
    defaulted = set(DEFAULTED)
    names = feature_columns(t.zip_census)
    types = dict(out.dtypes)

    def column(name: str):
        if name not in defaulted:
            return F.col(name)
        zero = F.lit(False) if name.startswith("dislikes_") else F.lit(0)
        return F.coalesce(F.col(name), zero).cast(types[name]).alias(name)

    return out.select(*KEYS, *[column(n) for n in names])


# --------------------------------------------------------------------------- jobs

@dataclass
class SnapshotStore:
    """Where the weekly jobs keep their outputs."""
    root: str

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    def labels(self, offset: int) -> str:
        return f"{self.root}/canceled_within_{offset}_days"


def extract_snapshots(t: SourceTables, cal: Calendar, store: SnapshotStore) -> DataFrame:
    """Build the snapshot at every cutoff and store one dataset per date.

    A rerun replaces exactly the dates it builds.  Returns the stored rows.
    """
    snap = feature_snapshot(t, cal, t.payment_profiles).withColumnRenamed(CUTOFF, "input_date")
    write_snapshots(snap, store.snapshots, dates=cal.dates)
    return read_snapshots(t.spark, store.snapshots, cal.dates)


def label_snapshots(t: SourceTables, input_dates: Calendar, store: SnapshotStore,
                    offset: int = FOLD_OFFSET_DAYS) -> DataFrame:
    """Churn labels at each input date, stored per date under ``canceled_within_{offset}_days``."""
    labels = cohorts.churn_labels(t.members, t.subscription_events, t.menu_boxes,
                                  t.member_discounts, input_dates, offset)
    write_snapshots(labels, store.labels(offset), dates=input_dates.dates)
    return read_snapshots(t.spark, store.labels(offset), input_dates.dates)


def load_training_panel(spark: SparkSession, store: SnapshotStore, dates,
                        offset: int = FOLD_OFFSET_DAYS) -> DataFrame:
    """Stored snapshots and labels of ``dates`` joined on (member, input date)."""
    features = read_snapshots(spark, store.snapshots, dates)
    labels = read_snapshots(spark, store.labels(offset), dates)
    return features.join(labels, ["input_date", USER])


# Dates of the standard training panel: five weekly input dates ending with the newest one.
PANEL_DATES = weekly_input_dates(LAST_OUTCOME_DATE, 5)


def run_feature_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot at the newest weekly input date."""
    t = SourceTables(spark, root)
    return feature_snapshot(t, Calendar([WEEKLY_CUTOFFS.last]), t.payment_profiles)


def run_extract_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Weekly snapshots for every labelled input date and the last outcome date."""
    cal = WEEKLY_CUTOFFS.union(Calendar([LAST_OUTCOME_DATE]))
    store = SnapshotStore(run_folder(spark, "extract_snapshots"))
    return extract_snapshots(SourceTables(spark, root), cal, store)


def run_label_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day churn labels for the twelve weekly folds ending at the last outcome date."""
    store = SnapshotStore(run_folder(spark, "label_snapshots"))
    dates = weekly_input_dates(LAST_OUTCOME_DATE, LABEL_FOLDS)
    return label_snapshots(SourceTables(spark, root), dates, store, FOLD_OFFSET_DAYS)


def run_load_training_panel(spark: SparkSession, root: str) -> DataFrame:
    """Extract, label and stack the five-week training panel."""
    t = SourceTables(spark, root)
    store = SnapshotStore(run_folder(spark, "training_panel"))
    extract_snapshots(t, PANEL_DATES, store)
    label_snapshots(t, PANEL_DATES, store)
    return load_training_panel(spark, store, PANEL_DATES.dates)


LABEL_SNAPSHOTS_SQL = cohorts.CHURN_LABELS_SQL
