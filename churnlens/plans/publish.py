"""Publishing jobs: the eligible cohort export, and parameterised SQL over the sources."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from churnlens.plans.calendar import ELIGIBILITY_FOLDS, LAST_OUTCOME_DATE, fold_calendar
from churnlens.plans.cohorts import eligible_members_by_fold
from churnlens.session import run_folder
from churnlens.sources.catalog import replace_table, run_sql
from churnlens.sources.csv_io import write_csv_dataset
from churnlens.sources.tables import SourceTables

COHORT_TABLE = "analytics.propensity_model_subscribers"


def export_name(start: dt.date, end: dt.date) -> str:
    return f"eligible_users_{start.isoformat()}_to_{end.isoformat()}"


def publish_eligible_cohort(t: SourceTables, outcome_date: dt.date, n_folds: int,
                            root: str, table: str = COHORT_TABLE) -> DataFrame:
    """Members eligible at any fold's input end: exported as CSV and swapped into ``table``.

    The stacked per-fold eligibility is computed once; the distinct ids are
    written to ``{root}/exports/eligible_users_{start}_to_{end}`` and the
    shared table is replaced from staged data, so a failed load leaves the
    previous table readable.
    """
    folds = fold_calendar(outcome_date, n_folds)
    cohort = eligible_members_by_fold(t.members, t.subscription_events, t.menu_boxes,
                                      t.member_discounts, folds)
    name = export_name(folds[-1].input_start, folds[0].input_end)
    # Stage and swap the table first; the export is then read from the staged copy.
    replace_table(cohort.members, table, f"{root}/warehouse")
    published = t.spark.table(table)
    write_csv_dataset(published, root, "exports", name)
    return published


def run_publish_eligible_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Publish the members eligible on any of the eleven standard weekly fold end dates."""
    return publish_eligible_cohort(SourceTables(spark, root), LAST_OUTCOME_DATE,
                                   ELIGIBILITY_FOLDS, run_folder(spark, "publish_eligible_cohort"))


# User SQL shipped with the library: members active by change code on :end_date.
ACTIVE_SUBSCRIBERS_SQL = (Path(__file__).parent / "sql" / "active_subscribers.sql").read_text()


def run_parameterized_sql(spark: SparkSession, root: str,
                          sql: str = ACTIVE_SUBSCRIBERS_SQL,
                          params: dict | None = None) -> DataFrame:
    """Run SQL text with named parameters over the source tables registered as views."""
    t = SourceTables(spark, root)
    views = {n: t.table(n) for n in ("members", "subscription_events", "menu_boxes",
                                     "member_discounts")}
    return run_sql(spark, sql, params or {"end_date": LAST_OUTCOME_DATE}, views)


PUBLISH_ELIGIBLE_COHORT_SQL = f"""
WITH cutoffs AS (SELECT unnest([{", ".join(
    f"DATE '{f.input_end.isoformat()}'" for f in fold_calendar(LAST_OUTCOME_DATE, ELIGIBILITY_FOLDS))}]) AS cutoff),
ev AS (
  SELECT c.cutoff, e.* FROM subscription_events e
  JOIN cutoffs c ON CAST(e.subscription_changed_at AS DATE) <= c.cutoff),
mx AS (SELECT cutoff, internal_user_id, max(subscription_changed_at) AS ts FROM ev GROUP BY 1, 2),
active AS (
  SELECT DISTINCT ev.cutoff, ev.internal_user_id FROM ev JOIN mx ON ev.cutoff = mx.cutoff
   AND ev.internal_user_id = mx.internal_user_id AND ev.subscription_changed_at = mx.ts
  WHERE ev.subscription_status_change_event IS NOT NULL
    AND ev.subscription_status_change_event <> 'cancelation')
SELECT DISTINCT a.internal_user_id FROM active a
JOIN members m ON m.internal_user_id = a.internal_user_id
WHERE m.email IS NOT NULL AND NOT suffix(m.email, '@crew.example')
  AND EXISTS (SELECT 1 FROM menu_boxes b WHERE b.internal_user_id = a.internal_user_id
              AND b.status = 'shipped' AND b.delivery_date <= a.cutoff
              AND b.nth_delivery IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM member_discounts d WHERE d.user_id = a.internal_user_id
              AND d.discount_category IN ('corporate', 'employee')
              AND CAST(d.discount_created_at AS DATE) <= a.cutoff)
"""

RUN_PARAMETERIZED_SQL_SQL = ACTIVE_SUBSCRIBERS_SQL.replace(
    ":end_date", f"DATE '{LAST_OUTCOME_DATE.isoformat()}'")
