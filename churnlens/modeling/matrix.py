"""Model matrices from a spec: cohorts, outcomes and feature tables joined by key.

A spec names an outcome table and an ordered list of feature tables, each
with the columns to drop.  Feature tables are keyed by (cutoff, member);
model rows by (member, input_date), with input_date the feature cutoff.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.joins import left_join_all

KEYS = ("internal_user_id", "input_date")
FEATURE_KEYS = ("cutoff", "internal_user_id")


@dataclass(frozen=True)
class ModelSpec:
    """What a model is fitted on: outcome name, feature tables in order, columns dropped per table."""
    algorithm_name: str
    outcomes: str
    features: dict[str, list[str]] = field(default_factory=dict)
    cohorts: dict | None = None

    def to_json(self) -> str:
        return json.dumps({"algorithm_name": self.algorithm_name, "outcomes": self.outcomes,
                           "features": self.features, "cohorts": self.cohorts}, sort_keys=True)


def select_cohort(cohorts: DataFrame, keys: Sequence[str], cohort_column: str,
                  included: Sequence, role: str, role_column: str = "fit_or_predict") -> DataFrame:
    """Distinct keys whose cohort value is in ``included`` and whose role equals ``role``."""
    if not included:
        return cohorts.select(*keys).limit(0)
    return (cohorts.where(F.col(cohort_column).isin(list(included))
                          & (F.col(role_column) == F.lit(role)))
            .select(*keys).distinct())


def as_model_keys(feature_table: DataFrame) -> DataFrame:
    """Rename a feature table's cutoff to the model key ``input_date``."""
    return feature_table.withColumnRenamed("cutoff", "input_date")


def load_feature_tables(table: DataFrame, cohort: DataFrame, drops: Sequence[str] = (),
                        keys: Sequence[str] = FEATURE_KEYS) -> DataFrame:
    """Rows of ``table`` whose keys are in ``cohort``, minus the dropped columns.

    A semi join: cohort rows never multiply table rows; dropping an absent
    column is not an error.
    """
    return table.join(cohort.select(*keys), list(keys), "left_semi").drop(*drops)


def training_matrix(outcomes: DataFrame, tables: Sequence[DataFrame],
                    outcome_column: str = "canceled", keys: Sequence[str] = KEYS) -> DataFrame:
    """Each outcome row with ``outcome``, left-joined to every feature table in order.

    Feature tables must be keyed by ``keys`` (see :func:`as_model_keys`) and
    unique on them.  A shared non-key column name is an error.
    """
    spine = outcomes.select(*keys, F.col(outcome_column).alias("outcome"))
    return left_join_all(spine, list(tables), keys)


def scoring_matrix(cohort: DataFrame, tables: Sequence[DataFrame], scored: DataFrame,
                   algorithm_id: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """Cohort rows of the first feature table not yet scored by ``algorithm_id``.

    The first table is the spine; later tables are left-joined.  ``scored``
    is the current predictions table (keys and ``algorithm_id``); a stored
    key with a null part never blocks a row.
    """
    spine = tables[0].join(cohort.select(*keys).distinct(), list(keys), "left_semi")
    done = (scored.where(F.col("algorithm_id") == F.lit(algorithm_id))
            .select(*keys).dropna())
    pending = spine.join(done, list(keys), "left_anti")
    return left_join_all(pending, list(tables[1:]), keys)
