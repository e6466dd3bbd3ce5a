"""Who counts at a cutoff: active members, exclusions, eligibility and snapshot members.

All functions take a :class:`~churnlens.operators.asof.Calendar` and answer
for every cutoff at once; a single date is a one-date calendar.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions import local_date, not_staff_email, week_diff
from churnlens.operators.asof import (
    CUTOFF, Calendar, first_time_on_cutoffs, latest_state, lifetime_totals)
from churnlens.plans.calendar import (
    ELIGIBILITY_FOLDS, LAST_OUTCOME_DATE, WEEKLY_CUTOFFS, WEEKLY_CUTOFFS_SQL, Fold,
    fold_calendar)
from churnlens.sources.tables import SourceTables

USER = "internal_user_id"
# Staff accounts are recognised by this e-mail domain.
STAFF_DOMAIN = "crew.example"
# Discount categories that make a member ineligible for modelling, and for a snapshot row.
ELIGIBILITY_EXCLUDED = ("corporate", "employee")
SNAPSHOT_EXCLUDED = ("employee",)
CANCELATION = "cancelation"
INACTIVE_CODE = 2


# --------------------------------------------------------------------------- active members

def _active(subscription_events: DataFrame, cal: Calendar, flag) -> DataFrame:
    state = latest_state(subscription_events, [USER], "subscription_changed_at", cal, flag)
    return state.where(F.col("latest_flag")).select(CUTOFF, USER)


def active_members(subscription_events: DataFrame, cal: Calendar) -> DataFrame:
    """(cutoff, member) whose latest event by the cutoff is a known non-cancelation.

    The latest instant is picked first and tested second, so an older
    activation never rescues a later cancelation; a tie at the latest instant
    is active when any tied row is.
    """
    ev = F.col("subscription_status_change_event")
    return _active(subscription_events, cal, ev.isNotNull() & (ev != CANCELATION))


def active_members_by_code(subscription_events: DataFrame, cal: Calendar) -> DataFrame:
    """As :func:`active_members`, testing the change code: known and not 2 (inactive)."""
    code = F.col("change_type")
    return _active(subscription_events, cal, code.isNotNull() & (code != INACTIVE_CODE))


def latest_state_as_of(subscription_events: DataFrame, cal: Calendar) -> DataFrame:
    """Every subscription row at each member's latest instant on or before each cutoff.

    A bag: tied and exactly repeated rows all survive.
    """
    latest = (latest_state(subscription_events, [USER], "subscription_changed_at", cal)
              .withColumnRenamed("latest_ts", "subscription_changed_at"))
    return (subscription_events.join(latest, [USER, "subscription_changed_at"])
            .select(CUTOFF, USER, "subscription_changed_at",
                    "subscription_status_change_event", "change_type"))


# --------------------------------------------------------------------------- exclusions

def discount_exclusions(member_discounts: DataFrame, cal: Calendar,
                        categories=ELIGIBILITY_EXCLUDED) -> DataFrame:
    """(cutoff, user_id) holding a discount of ``categories`` created on or before the cutoff."""
    held = member_discounts.where(F.col("discount_category").isin(list(categories)))
    return first_time_on_cutoffs(held, ["user_id"], "discount_created_at", cal) \
        .select(CUTOFF, "user_id")


def staff_email_filter(members: DataFrame, domain: str = STAFF_DOMAIN) -> DataFrame:
    """Members with a known e-mail that is not a staff address (exact, untrimmed test)."""
    return members.where(not_staff_email("email", domain)).select(USER, "email")


# --------------------------------------------------------------------------- eligibility

def eligible_members(members: DataFrame, subscription_events: DataFrame,
                     menu_boxes: DataFrame, member_discounts: DataFrame,
                     cal: Calendar, staff_domain: str = STAFF_DOMAIN) -> DataFrame:
    """Members eligible for modelling at each cutoff, with tenure and boxes delivered.

    Active, not holding a staff or corporate discount, not staff, and with a
    shipped box by the cutoff.  ``weeks_since_activation`` counts Sunday week
    boundaries from the New York sign-up date to the cutoff.
    """
    active = active_members(subscription_events, cal)
    shipped = (menu_boxes.where(F.col("status") == "shipped")
               .select(USER, "delivery_date", "nth_delivery"))
    boxes = (lifetime_totals(shipped, [USER], "delivery_date", cal, maxs=["nth_delivery"])
             .where(F.col("nth_delivery").isNotNull())
             .withColumnRenamed("nth_delivery", "n_boxes_delivered"))
    people = (members.where(not_staff_email("email", staff_domain))
              .select(USER, local_date("source_created_at").alias("_joined")))
    excluded = (discount_exclusions(member_discounts, cal, ELIGIBILITY_EXCLUDED)
                .withColumnRenamed("user_id", USER))
    return (active.join(boxes, [CUTOFF, USER])
            .join(people, USER)
            .join(excluded, [CUTOFF, USER], "left_anti")
            .select(CUTOFF, USER,
                    week_diff(F.col("_joined"), F.col(CUTOFF)).cast("bigint")
                    .alias("weeks_since_activation"),
                    F.col("n_boxes_delivered").cast("int")))


@dataclass
class FoldEligibility:
    by_fold: DataFrame
    members: DataFrame


def eligible_members_by_fold(members: DataFrame, subscription_events: DataFrame,
                             menu_boxes: DataFrame, member_discounts: DataFrame,
                             folds: list[Fold]) -> FoldEligibility:
    """Eligibility at each fold's input end, tagged ``fold_end_date``, plus distinct members.

    All folds are evaluated in one pass over the sources.
    """
    cal = Calendar(f.input_end for f in folds)
    stacked = (eligible_members(members, subscription_events, menu_boxes, member_discounts, cal)
               .withColumnRenamed(CUTOFF, "fold_end_date"))
    return FoldEligibility(stacked, stacked.select(USER).distinct())


# --------------------------------------------------------------------------- snapshot members

def snapshot_candidates(members: DataFrame, subscription_events: DataFrame,
                        member_discounts: DataFrame, cal: Calendar,
                        staff_domain: str = STAFF_DOMAIN) -> DataFrame:
    """Members who get a feature-snapshot row at each cutoff if they had a delivery by then.

    Active by change code, subscribed before the cutoff's midnight, no
    employee discount, not staff.
    """
    active = active_members_by_code(subscription_events, cal)
    people = (members.where(not_staff_email("email", staff_domain)
                            & F.col("source_created_at").isNotNull())
              .select(USER, "source_created_at"))
    excluded = (discount_exclusions(member_discounts, cal, SNAPSHOT_EXCLUDED)
                .withColumnRenamed("user_id", USER))
    return (active.join(people, USER)
            .where(F.col("source_created_at") <= F.col(CUTOFF).cast("timestamp_ntz"))
            .join(excluded, [CUTOFF, USER], "left_anti")
            .select(CUTOFF, USER))


def snapshot_members(members: DataFrame, subscription_events: DataFrame,
                     menu_boxes: DataFrame, member_discounts: DataFrame,
                     cal: Calendar, staff_domain: str = STAFF_DOMAIN) -> DataFrame:
    """Members who get a feature-snapshot row at each cutoff.

    The candidates with a shipped normal box by the cutoff.
    """
    delivered = first_time_on_cutoffs(
        menu_boxes.where((F.col("status") == "shipped")
                         & (F.col("delivery_schedule_type") == "normal")),
        [USER], "delivery_date", cal)
    return snapshot_candidates(members, subscription_events, member_discounts, cal,
                               staff_domain).join(delivered, [CUTOFF, USER])


def _present_later(rows: DataFrame, key: str, offset: int) -> DataFrame:
    """Add ``_later``: whether the key also has a row exactly ``offset`` days after this one.

    A range frame over day numbers per key; each key has at most one row per
    cutoff, so a hot key costs no more than the calendar length.
    """
    day = F.datediff(F.col(CUTOFF), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy(key).orderBy(day).rangeBetween(offset, offset)
    return rows.withColumn("_later", F.count(F.lit(1)).over(w) > 0)


def churn_labels(members: DataFrame, subscription_events: DataFrame, menu_boxes: DataFrame,
                 member_discounts: DataFrame, input_dates: Calendar,
                 offset: int = 7) -> DataFrame:
    """``canceled``: in the snapshot at d but not in the snapshot at d + offset.

    Snapshot members are computed once over the input and outcome dates
    together; being out and back in between does not count as churn.
    """
    both = input_dates.union(input_dates.shifted(offset))
    snap = snapshot_members(members, subscription_events, menu_boxes, member_discounts, both)
    labelled = _present_later(snap, USER, offset)
    return (labelled.where(F.col(CUTOFF).isin(list(input_dates.dates)))
            .select(F.col(CUTOFF).alias("input_date"), USER,
                    (~F.col("_later")).alias("canceled")))


def weekly_churn_rate(subscription_events: DataFrame, cal: Calendar,
                      offset: int = 7) -> DataFrame:
    """Per cutoff: members active, and how many of them are not active ``offset`` days later."""
    both = cal.union(cal.shifted(offset))
    active = _present_later(active_members(subscription_events, both), USER, offset)
    counts = (active.where(F.col(CUTOFF).isin(list(cal.dates)))
              .groupBy(CUTOFF)
              .agg(F.count(F.lit(1)).alias("active_members"),
                   F.count_if(~F.col("_later")).alias("gone_members")))
    spark = subscription_events.sparkSession
    return (cal.frame(spark).join(F.broadcast(counts), CUTOFF, "left")
            .select(CUTOFF,
                    F.coalesce("active_members", F.lit(0)).cast("bigint").alias("active_members"),
                    F.coalesce("gone_members", F.lit(0)).cast("bigint").alias("gone_members")))


# --------------------------------------------------------------------------- runnable queries

def run_active_members(spark: SparkSession, root: str) -> DataFrame:
    """Active members at the weekly cutoffs."""
    return active_members(SourceTables(spark, root).subscription_events, WEEKLY_CUTOFFS)


def run_active_members_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Active members by change code at the weekly cutoffs."""
    return active_members_by_code(SourceTables(spark, root).subscription_events, WEEKLY_CUTOFFS)


def run_latest_state_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Latest subscription rows at the weekly cutoffs."""
    return latest_state_as_of(SourceTables(spark, root).subscription_events, WEEKLY_CUTOFFS)


def run_discount_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Staff and corporate discount holders at the weekly cutoffs."""
    return discount_exclusions(SourceTables(spark, root).member_discounts, WEEKLY_CUTOFFS)


def run_staff_email_filter(spark: SparkSession, root: str) -> DataFrame:
    """Members with a known, non-staff e-mail."""
    return staff_email_filter(SourceTables(spark, root).members)


def run_eligible_members(spark: SparkSession, root: str) -> DataFrame:
    """Eligible members at the weekly cutoffs."""
    t = SourceTables(spark, root)
    return eligible_members(t.members, t.subscription_events, t.menu_boxes,
                            t.member_discounts, WEEKLY_CUTOFFS)


def run_eligible_members_by_fold(spark: SparkSession, root: str) -> DataFrame:
    """Eligibility stacked over the standard 11-fold calendar."""
    t = SourceTables(spark, root)
    folds = fold_calendar(LAST_OUTCOME_DATE, ELIGIBILITY_FOLDS)
    return eligible_members_by_fold(t.members, t.subscription_events, t.menu_boxes,
                                    t.member_discounts, folds).by_fold


def run_snapshot_members(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot members at the weekly cutoffs."""
    t = SourceTables(spark, root)
    return snapshot_members(t.members, t.subscription_events, t.menu_boxes,
                            t.member_discounts, WEEKLY_CUTOFFS)


def run_churn_labels(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day churn labels at the weekly input dates."""
    t = SourceTables(spark, root)
    return churn_labels(t.members, t.subscription_events, t.menu_boxes, t.member_discounts,
                        WEEKLY_CUTOFFS, 7)


def run_weekly_churn_rate(spark: SparkSession, root: str) -> DataFrame:
    """Active and gone counts at the weekly input dates."""
    return weekly_churn_rate(SourceTables(spark, root).subscription_events, WEEKLY_CUTOFFS, 7)


# --------------------------------------------------------------------------- reference SQL
# Plain-SQL statements of the same results over the raw tables, used to test the plans.

_LATEST_SQL = f"""
WITH cutoffs AS ({WEEKLY_CUTOFFS_SQL}),
ev AS (
  SELECT c.cutoff, e.* FROM subscription_events e
  JOIN cutoffs c ON CAST(e.subscription_changed_at AS DATE) <= c.cutoff),
mx AS (SELECT cutoff, internal_user_id, max(subscription_changed_at) AS ts FROM ev GROUP BY 1, 2),
latest AS (
  SELECT ev.* FROM ev JOIN mx ON ev.cutoff = mx.cutoff
   AND ev.internal_user_id = mx.internal_user_id AND ev.subscription_changed_at = mx.ts)
"""

ACTIVE_MEMBERS_SQL = _LATEST_SQL + """
SELECT DISTINCT cutoff, internal_user_id FROM latest
WHERE subscription_status_change_event IS NOT NULL
  AND subscription_status_change_event <> 'cancelation'
"""

ACTIVE_MEMBERS_BY_CODE_SQL = _LATEST_SQL + """
SELECT DISTINCT cutoff, internal_user_id FROM latest
WHERE change_type IS NOT NULL AND change_type <> 2
"""

LATEST_STATE_AS_OF_SQL = _LATEST_SQL + """
SELECT cutoff, internal_user_id, subscription_changed_at, subscription_status_change_event,
       change_type
FROM latest
"""

DISCOUNT_EXCLUSIONS_SQL = f"""
WITH cutoffs AS ({WEEKLY_CUTOFFS_SQL})
SELECT DISTINCT c.cutoff, d.user_id FROM member_discounts d
JOIN cutoffs c ON CAST(d.discount_created_at AS DATE) <= c.cutoff
WHERE d.discount_category IN ('corporate', 'employee')
"""

STAFF_EMAIL_FILTER_SQL = """
SELECT internal_user_id, email FROM members
WHERE email IS NOT NULL AND NOT suffix(email, '@crew.example')
"""

ELIGIBLE_MEMBERS_SQL = _LATEST_SQL + """,
active AS (
  SELECT DISTINCT cutoff, internal_user_id FROM latest
  WHERE subscription_status_change_event IS NOT NULL
    AND subscription_status_change_event <> 'cancelation'),
boxes AS (
  SELECT c.cutoff, b.internal_user_id, max(b.nth_delivery) AS n_boxes_delivered
  FROM menu_boxes b JOIN cutoffs c ON b.delivery_date <= c.cutoff
  WHERE b.status = 'shipped' GROUP BY 1, 2),
excluded AS (
  SELECT DISTINCT c.cutoff, d.user_id FROM member_discounts d
  JOIN cutoffs c ON CAST(d.discount_created_at AS DATE) <= c.cutoff
  WHERE d.discount_category IN ('corporate', 'employee'))
SELECT a.cutoff, a.internal_user_id,
  CAST(floor((a.cutoff - DATE '1970-01-04') / 7)
     - floor((CAST(timezone('America/New_York', m.source_created_at AT TIME ZONE 'UTC') AS DATE)
              - DATE '1970-01-04') / 7) AS BIGINT) AS weeks_since_activation,
  CAST(b.n_boxes_delivered AS INTEGER) AS n_boxes_delivered
FROM active a
JOIN members m ON m.internal_user_id = a.internal_user_id
JOIN boxes b ON b.cutoff = a.cutoff AND b.internal_user_id = a.internal_user_id
WHERE m.email IS NOT NULL AND NOT suffix(m.email, '@crew.example')
  AND b.n_boxes_delivered IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM excluded x WHERE x.cutoff = a.cutoff
                  AND x.user_id = a.internal_user_id)
"""

ELIGIBLE_MEMBERS_BY_FOLD_SQL = ELIGIBLE_MEMBERS_SQL.replace(
    WEEKLY_CUTOFFS_SQL,
    "SELECT unnest([" + ", ".join(
        f"DATE '{f.input_end.isoformat()}'"
        for f in fold_calendar(LAST_OUTCOME_DATE, ELIGIBILITY_FOLDS)) + "]) AS cutoff",
).replace("SELECT a.cutoff, a.internal_user_id,", "SELECT a.cutoff AS fold_end_date, a.internal_user_id,")


def _snapshot_members_sql(cutoffs_sql: str) -> str:
    return f"""
WITH cutoffs AS ({cutoffs_sql}),
ev AS (
  SELECT c.cutoff, e.* FROM subscription_events e
  JOIN cutoffs c ON CAST(e.subscription_changed_at AS DATE) <= c.cutoff),
mx AS (SELECT cutoff, internal_user_id, max(subscription_changed_at) AS ts FROM ev GROUP BY 1, 2),
active AS (
  SELECT DISTINCT ev.cutoff, ev.internal_user_id FROM ev JOIN mx ON ev.cutoff = mx.cutoff
   AND ev.internal_user_id = mx.internal_user_id AND ev.subscription_changed_at = mx.ts
  WHERE ev.change_type IS NOT NULL AND ev.change_type <> 2),
snap AS (
  SELECT a.cutoff, a.internal_user_id FROM active a
  JOIN members m ON m.internal_user_id = a.internal_user_id
  WHERE m.source_created_at <= CAST(a.cutoff AS TIMESTAMP)
    AND m.email IS NOT NULL AND NOT suffix(m.email, '@crew.example')
    AND EXISTS (SELECT 1 FROM menu_boxes b WHERE b.internal_user_id = a.internal_user_id
                AND b.status = 'shipped' AND b.delivery_schedule_type = 'normal'
                AND b.delivery_date <= a.cutoff)
    AND NOT EXISTS (SELECT 1 FROM member_discounts d WHERE d.user_id = a.internal_user_id
                AND d.discount_category = 'employee'
                AND CAST(d.discount_created_at AS DATE) <= a.cutoff))
"""


SNAPSHOT_MEMBERS_SQL = _snapshot_members_sql(WEEKLY_CUTOFFS_SQL) + "SELECT * FROM snap"

CHURN_LABELS_SQL = _snapshot_members_sql(
    WEEKLY_CUTOFFS_SQL + " UNION SELECT cutoff + 7 FROM (" + WEEKLY_CUTOFFS_SQL + ")") + f"""
SELECT s.cutoff AS input_date, s.internal_user_id,
       NOT EXISTS (SELECT 1 FROM snap n WHERE n.internal_user_id = s.internal_user_id
                   AND n.cutoff = s.cutoff + 7) AS canceled
FROM snap s WHERE s.cutoff IN ({WEEKLY_CUTOFFS_SQL})
"""

WEEKLY_CHURN_RATE_SQL = f"""
WITH cutoffs AS ({WEEKLY_CUTOFFS_SQL} UNION SELECT cutoff + 7 FROM ({WEEKLY_CUTOFFS_SQL})),
ev AS (
  SELECT c.cutoff, e.* FROM subscription_events e
  JOIN cutoffs c ON CAST(e.subscription_changed_at AS DATE) <= c.cutoff),
mx AS (SELECT cutoff, internal_user_id, max(subscription_changed_at) AS ts FROM ev GROUP BY 1, 2),
active AS (
  SELECT DISTINCT ev.cutoff, ev.internal_user_id FROM ev JOIN mx ON ev.cutoff = mx.cutoff
   AND ev.internal_user_id = mx.internal_user_id AND ev.subscription_changed_at = mx.ts
  WHERE ev.subscription_status_change_event IS NOT NULL
    AND ev.subscription_status_change_event <> 'cancelation')
SELECT w.cutoff,
  CAST(count(a.internal_user_id) AS BIGINT) AS active_members,
  CAST(count(a.internal_user_id) FILTER (WHERE NOT EXISTS (
      SELECT 1 FROM active b WHERE b.internal_user_id = a.internal_user_id
      AND b.cutoff = a.cutoff + 7)) AS BIGINT) AS gone_members
FROM ({WEEKLY_CUTOFFS_SQL}) w LEFT JOIN active a ON a.cutoff = w.cutoff
GROUP BY w.cutoff
"""
