"""Fold calendars and the weekly cutoffs the standard jobs run on."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.asof import Calendar

# Standard weekly job: last outcome date, number of labelled folds, days between folds.
LAST_OUTCOME_DATE = dt.date(2018, 1, 28)
LABEL_FOLDS = 12
FOLD_OFFSET_DAYS = 7
INPUT_WIDTH_DAYS = 56
ELIGIBILITY_FOLDS = 11
# Snapshots start counting activity from this date ("since 2017").
ACTIVITY_FLOOR = dt.date(2017, 1, 1)


@dataclass(frozen=True)
class Fold:
    fold: int
    outcome_date: dt.date
    input_end: dt.date
    input_start: dt.date


def fold_calendar(outcome_date: dt.date, n: int, offset: int = FOLD_OFFSET_DAYS,
                  width: int = INPUT_WIDTH_DAYS) -> list[Fold]:
    """``n`` folds stepping back ``offset`` days from ``outcome_date``.

    Fold i has outcome ``outcome_date - offset*i``, input end one offset
    before that and input start ``width`` days before the input end.
    """
    if n < 1:
        raise ValueError("a fold calendar needs at least one fold")
    folds = []
    for i in range(n):
        outcome = outcome_date - dt.timedelta(days=offset * i)
        end = outcome - dt.timedelta(days=offset)
        folds.append(Fold(i, outcome, end, end - dt.timedelta(days=width)))
    return folds


def fold_frame(spark: SparkSession, folds: list[Fold]) -> DataFrame:
    """The fold calendar as a tiny DataFrame (one row per fold)."""
    return spark.createDataFrame(
        [(f.fold, f.outcome_date, f.input_end, f.input_start) for f in folds],
        "fold INT, outcome_date DATE, input_end DATE, input_start DATE")


def weekly_input_dates(outcome_date: dt.date = LAST_OUTCOME_DATE, n: int = LABEL_FOLDS,
                       offset: int = FOLD_OFFSET_DAYS) -> Calendar:
    """Input dates of the weekly labelling job: one offset before each outcome date."""
    return Calendar(f.input_end for f in fold_calendar(outcome_date, n, offset))


# The default cutoffs of the per-block queries: 2017-11-05 .. 2018-01-21, weekly.
WEEKLY_CUTOFFS = weekly_input_dates()


def cutoffs_sql(cal: Calendar) -> str:
    """A one-column SQL relation ``cutoff`` listing the calendar's dates."""
    items = ", ".join(f"DATE '{d.isoformat()}'" for d in cal.dates)
    return f"SELECT unnest([{items}]) AS cutoff"


WEEKLY_CUTOFFS_SQL = cutoffs_sql(WEEKLY_CUTOFFS)
