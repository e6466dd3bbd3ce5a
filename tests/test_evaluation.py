"""Evaluation tables on hand-worked scores, and exact ranks against brute force."""

import random

from pyspark.sql import functions as F

from churnlens.operators.ranking import rank_within_groups, score_summary, totals_above
from churnlens.plans.evaluation import (
    binary_at_k, confusion_matrix, precision_recall_by_population, roc_auc, roc_auc_binned)

SCORES = [(1, 0.9, True), (2, 0.8, True), (3, 0.8, False), (4, 0.1, False)]


def _scored(spark):
    return spark.createDataFrame(SCORES, "id BIGINT, score DOUBLE, label BOOLEAN")


def test_worked_example(spark):
    df = _scored(spark)
    flags = {r.id: r.flag for r in binary_at_k(df, "score", 50).collect()}
    assert flags == {1: 1, 2: 0, 3: 0, 4: 0}
    assert {r.flag for r in binary_at_k(df, "score", 100).collect()} == {1}
    pr = {r.threshold: r for r in precision_recall_by_population(df, "label", "score").collect()}
    assert abs(pr[0.8].precision - 2 / 3) < 1e-12
    assert pr[0.8].recall == 1.0 and pr[0.8].population_share == 0.75
    auc = roc_auc(df, "label", "score").first()
    assert (round(auc.auc, 12), auc.n_pos, auc.n_neg) == (0.875, 2, 2)
    assert abs(roc_auc_binned(df, "label", "score").first().auc - 0.875) < 1e-9


def test_auc_without_a_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2, True), (2, 0.4, True)], "id BIGINT, score DOUBLE, label BOOLEAN")
    r = roc_auc(df, "label", "score").first()
    assert r.auc is None and r.n_pos == 2 and r.n_neg == 0


def test_confusion_matrix_has_every_cell(spark):
    df = spark.createDataFrame([(True, True), (True, True), (True, False)], "t BOOLEAN, p BOOLEAN")
    cells = {(r.true_class, r.predicted_class): (r["count"], r.share)
             for r in confusion_matrix(df, "t", "p", [False, True]).collect()}
    assert cells[(False, False)] == (0, None) and cells[(False, True)] == (0, None)
    assert cells[(True, True)][0] == 2 and abs(cells[(True, True)][1] - 2 / 3) < 1e-12


def test_exact_auc_matches_pair_count(spark):
    rng = random.Random(3)
    rows = [(i, float(rng.randint(0, 30)), rng.random() < 0.3) for i in range(400)]
    df = spark.createDataFrame(rows, "id BIGINT, score DOUBLE, label BOOLEAN")
    pos = [s for _, s, l in rows if l]
    neg = [s for _, s, l in rows if not l]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert abs(roc_auc(df, "label", "score").first().auc - wins / (len(pos) * len(neg))) < 1e-12
    assert abs(roc_auc_binned(df, "label", "score").first().auc - wins / (len(pos) * len(neg))) < 1e-3


def test_totals_above_and_ranks_are_exact(spark):
    rng = random.Random(11)
    values = [rng.randint(0, 500) / 7 for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "s DOUBLE")
    got = {r.s: r.n_above for r in totals_above(score_summary(df, "s"), "s", ["n"], bins=16).collect()}
    for v in set(values):
        assert got[v] == sum(1 for w in values if w > v)
    keyed = spark.createDataFrame([(i, i % 3) for i in range(3000)], "k BIGINT, g INT")
    ranked = rank_within_groups(keyed, ["g"], F.xxhash64(F.lit(5), "k"), ["k"], bits=6).collect()
    for g in range(3):
        ranks = sorted(r._rank for r in ranked if r.g == g)
        assert ranks == list(range(1000))
