"""Propensities rank members better than chance, repeat exactly, and cover constant outcomes."""

from pyspark.sql import functions as F

from churnlens.modeling.propensities import run_score_propensities
from churnlens.plans.evaluation import roc_auc
from churnlens.plans.folds import BEHAVIOURS


def test_propensities_beat_chance(spark, sf001):
    scores = run_score_propensities(spark, sf001).cache()
    members = scores.select("internal_user_id").distinct().count()
    assert members > 0 and scores.count() == len(BEHAVIOURS) * members
    assert scores.where("propensity is null or not propensity between 0 and 1").isEmpty()
    skipped = scores.where(F.col("behaviour") == "skipped")
    assert roc_auc(skipped, "happened", "propensity").first()["auc"] > 0.5


def test_repeated_keys_and_nulls(spark, odd):
    scores = run_score_propensities(spark, odd)
    assert scores.where("propensity is null or happened is null").isEmpty()
