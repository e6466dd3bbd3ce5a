"""How likely each member is to show a behaviour next week: one model per behaviour."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.modeling import registry
from churnlens.modeling.forest import SEED, fit_forest, score_classes
from churnlens.modeling.split import sorted_classes
from churnlens.operators.asof import Calendar
from churnlens.plans.features.activity import acquisition_traits
from churnlens.plans.folds import (
    BEHAVIOURS, FOLD_DATES, KEYS, USER, extract_fold_features, extract_fold_outcomes)
from churnlens.session import run_folder
from churnlens.sources.tables import SourceTables


def score_propensities(t: SourceTables, root: str, dates: Calendar = FOLD_DATES,
                       seed: int = SEED, parallelism: int = 5) -> DataFrame:
    """Fit each behaviour's model on all dates but the last and score the last date's members.

    Features are those of the folds and the members' acquisition traits.  Each model is saved
    under ``root`` by its behaviour's name, and the saved one gives the scores.  If a behaviour's
    outcomes are all the same there is nothing to fit: the propensity is then 1 or 0, and 0
    without any training rows.
    """
    spark = t.spark
    (extract_fold_features(t, dates).join(acquisition_traits(t.members), USER)
     .join(extract_fold_outcomes(t, dates), list(KEYS)).write.parquet(f"{root}/rows"))
    rows = spark.read.parquet(f"{root}/rows")
    is_last = F.col("input_date") == F.lit(dates.last)

    def score(behaviour: str) -> DataFrame:
        one = rows.drop(*(b for b in BEHAVIOURS if b != behaviour))
        train, latest = one.where(~is_last), one.where(is_last)
        known = sorted_classes(train, behaviour)
        if len(known) < 2:
            scored = latest.withColumn("predicted_true", F.lit(float(known == [True])))
        else:
            registry.save_model(fit_forest(train, behaviour, KEYS, seed), root, behaviour)
            scored = score_classes(registry.load_model(spark, root, behaviour), latest, KEYS)
        return scored.select(F.lit(behaviour).alias("behaviour"), USER,
                             F.col(behaviour).alias("happened"),
                             F.col("predicted_true").alias("propensity"))

    with ThreadPoolExecutor(parallelism) as pool:
        first, *others = pool.map(score, BEHAVIOURS)
    for more in others:
        first = first.union(more)
    return first


def run_score_propensities(spark: SparkSession, root: str) -> DataFrame:
    """Propensities of the members eligible at the newest weekly date."""
    return score_propensities(SourceTables(spark, root), run_folder(spark, "propensities"))
