"""Model stages: encoders, imputation, split, forest on a planted signal, registry and rescoring."""

import datetime as dt
import json
import random
import uuid
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql import functions as F

from churnlens.modeling import churn_models, explain, forest, registry
from churnlens.modeling.encoders import DummyEncoder, MeanImputer, impute_missing
from churnlens.modeling.explain import explain_rows
from churnlens.modeling.forest import feature_importances, feature_roles, fit_forest, grid_search, score_classes
from churnlens.modeling.matrix import ModelSpec, scoring_matrix, training_matrix
from churnlens.modeling.split import binarize_labels, inverse_labels, stratified_split
from churnlens.operators.profile import category_levels, infer_categoricals
from churnlens.plans.evaluation import roc_auc
from churnlens.session import run_folder

D = dt.date(2018, 1, 21)


def test_dummy_encoder_keeps_levels_and_zeroes_unseen(spark):
    fit = spark.createDataFrame([("a",), ("b",)], "c STRING")
    rows = spark.createDataFrame([(1, "a"), (2, "z"), (3, None)], "id INT, c STRING")
    out = DummyEncoder(inputCols=["c"]).fit(fit).transform(rows).orderBy("id").collect()
    assert [(r.c_a, r.c_b, r.c_nan) for r in out] == [(1, 0, 0), (0, 0, 0), (0, 0, 1)]


def test_dummy_encoder_tells_null_from_the_text_nan(spark):
    rows = spark.createDataFrame([(1, "nan"), (2, None), (3, "b")], "id INT, c STRING")
    out = DummyEncoder(inputCols=["c"]).fit(rows).transform(rows).orderBy("id")
    assert out.columns == ["id", "c_b", 'c_"nan"', "c_nan"]
    assert [tuple(r)[1:] for r in out.collect()] == [(0, 1, 0), (0, 0, 1), (1, 0, 0)]


def test_dummy_encoder_and_explanations_take_many_levels(spark):
    # A text column made up for the test with 20,000 levels; the label depends on x alone.
    rows = spark.range(20_001).select(
        F.col("id").alias("internal_user_id"), F.lit(D).alias("input_date"), (F.col("id") % 2 == 0).alias("outcome"),
        (F.col("id") % 2).cast("double").alias("x"), F.when(F.col("id") > 0, F.concat(F.lit("v"), "id")).alias("c"))
    encoder = DummyEncoder(inputCols=["c"], outputCol="levels").fit(rows)
    names = encoder.output_columns()
    assert len(names) == 20_001 and names[-1] == "c_nan"
    extra = rows.limit(0).union(spark.createDataFrame([(7, D, True, 0.0, "v7"), (8, D, True, 0.0, None),
                                                       (9, D, True, 0.0, "unseen")], rows.schema))
    found = {r.internal_user_id: [names[i] for i in r.levels.toArray().nonzero()[0]]
             for r in encoder.transform(extra).collect()}
    assert found == {7: ["c_v7"], 8: ["c_nan"], 9: []}
    model = fit_forest(rows, num_trees=2, max_depth=2)
    top = explain_rows(model, rows, extra, n_features=2, n_samples=50).collect()
    assert len(top) == 6 and {r.feature for r in top} == {"x", "c"}


def test_category_codes_over_many_tasks(spark):
    levels = [f"l{i * 7919 % 30011}" for i in range(30_000)] + ["", "Z", "é", "nan"]
    rows = spark.createDataFrame([(v, "one") for v in levels] + [(None, None)], "a STRING, b STRING").repartition(9)
    got = {(r.column_name, r.level): r.code for r in category_levels(rows, ["a", "b"]).collect()}
    assert got == {("a", v): i for i, v in enumerate(sorted(levels))} | {("b", "nan"): 0, ("b", "one"): 1}


def test_roles_follow_column_types(spark):
    df = spark.createDataFrame([(1, 0, True, "a", D)], "k INT, two INT, flag BOOLEAN, t STRING, d DATE")
    assert feature_roles(df, ["k"]) == (["t"], ["two", "flag"])


def test_predictions_come_from_the_standard_search(spark, monkeypatch):
    searched = []

    def fit(t, specs, root, panel_dates=None, grid=None):
        searched.append(grid or churn_models.DEFAULT_GRID)
        return churn_models.FittedSpecs(None, [1])

    monkeypatch.setattr(churn_models, "fit_models", fit)
    monkeypatch.setattr(churn_models, "predict_models", lambda t, root, ids: ids)
    assert churn_models.run_predict_models(spark, "unread") == [1]
    assert searched == [churn_models.DEFAULT_GRID]


def test_imputers_use_exact_means(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x INT")
    assert sorted(r.x for r in impute_missing(df, df, ["x"]).collect()) == [1.0, 1.5, 2.0]
    model = MeanImputer(inputCols=["x"], suffix="_f").fit(df)
    assert sorted(r.x_f for r in model.transform(df).collect()) == [1.0, 1.5, 2.0]
    empty = spark.createDataFrame([(None,), (None,)], "x INT")
    assert {r.x_f for r in MeanImputer(inputCols=["x"], suffix="_f").fit(empty)
            .transform(empty).collect()} == {0.0}


def test_categorical_inference(spark):
    df = spark.createDataFrame([(0, 1, "s"), (1, 0, "t"), (None, None, None)],
                               "x INT, grade_A INT, t STRING")
    got = {r.column_name: r.is_categorical for r in infer_categoricals(df).collect()}
    assert got == {"x": True, "grade_A": False, "t": True}


def test_stratified_split_counts_and_repeatability(spark):
    rows = [(i, i % 10 == 0) for i in range(1000)]
    df = spark.createDataFrame(rows, "id BIGINT, y BOOLEAN")
    a = stratified_split(df, ["id"], "y", 0.2, 1100)
    b = stratified_split(df.repartition(7).orderBy(F.rand(1)), ["id"], "y", 0.2, 1100)
    counts = {(r.y, r.set): r["count"] for r in a.groupBy("y", "set").count().collect()}
    assert counts == {(True, "test"): 20, (True, "train"): 80, (False, "test"): 180,
                      (False, "train"): 720}
    assert sorted(r.id for r in a.where("set = 'test'").collect()) == \
        sorted(r.id for r in b.where("set = 'test'").collect())
    c = stratified_split(df, ["id"], "y", 0.2, 7)
    assert sorted(r.id for r in c.where("set = 'test'").collect()) != \
        sorted(r.id for r in a.where("set = 'test'").collect())


def test_binarize_labels_round_trip(spark):
    df = spark.createDataFrame([(1, 5), (2, 1), (3, 10), (4, None)], "id INT, v INT")
    out, classes = binarize_labels(df, "v")
    assert classes == [1, 5, 10]
    back = inverse_labels(out, classes, "v", "w").collect()
    assert sorted((r.id, r.w) for r in back) == [(1, 5), (2, 1), (3, 10)]
    two, cls = binarize_labels(df.where("v < 10"), "v")
    assert cls == [1, 5] and "v_5" in two.columns and "v_1" not in two.columns


def _planted(spark, n=600, seed=5):
    # Training rows made up for the test: the label depends on x only.
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = rng.random()
        noise = rng.random()
        tier = rng.choice(["a", "b", None])
        rows.append((i, D, x > 0.6, x, noise, tier, 1.0))
    return spark.createDataFrame(
        rows, "internal_user_id BIGINT, input_date DATE, outcome BOOLEAN, x DOUBLE, "
              "noise DOUBLE, tier STRING, constant DOUBLE")


def test_forest_finds_planted_signal_and_round_trips(spark):
    df = _planted(spark)
    split = stratified_split(df, ["internal_user_id", "input_date"], "outcome").cache()
    train = split.where("set = 'train'").drop("set")
    test = split.where("set = 'test'").drop("set")
    model = fit_forest(train, num_trees=20, max_depth=5)
    assert "constant" not in model.features and "x" in model.features
    assert model.classes == [False, True]
    scored = score_classes(model, test)
    assert roc_auc(scored, "outcome", "predicted_true").first().auc > 0.95
    imp = feature_importances(model, None, spark).collect()
    assert imp[0].feature == "x" and abs(sum(r.importance for r in imp) - 1) < 1e-9
    assert [r.rank for r in imp] == list(range(1, len(imp) + 1))

    root = run_folder(spark, "model-test")
    registry.save_model(model, root, 7)
    again = registry.load_model(spark, root, 7)
    assert again.classes == model.classes
    a = {r.internal_user_id: r.predicted_true for r in scored.collect()}
    b = {r.internal_user_id: r.predicted_true for r in score_classes(again, test).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)
    with pytest.raises(Exception):
        registry.load_model(spark, root, 8)

    top = explain_rows(model, train, test.limit(5), n_features=2, n_samples=100).collect()
    assert len(top) == 10
    assert all(r.feature == "x" for r in top if r.rank == 1)


def test_a_forest_has_as_many_tasks_as_its_rows_need(spark):
    keys = ("internal_user_id", "input_date")
    frame = forest._training_frame(_planted(spark, 300), "outcome", [False, True], ["x"], ["tier"], keys)
    assert int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert frame.rdd.getNumPartitions() == 1


def test_forests_are_fitted_together_while_cores_would_be_idle():
    assert forest._forests_at_once(cores=8, tasks=12, most=8) == 2
    assert forest._forests_at_once(cores=12, tasks=72, most=8) == 1
    assert forest._forests_at_once(cores=8, tasks=1, most=8) == 8


def test_keeping_the_node_of_each_row_gives_the_same_trees(spark):
    rows = forest._labelled(_planted(spark, 300), "outcome", [False, True], ["x"], []).select(
        "label_index", F.expr("coalesce(x, 0D)").alias("x"))
    rows = VectorAssembler(inputCols=["x"], outputCol="selected").transform(rows).coalesce(1).cache()
    stage = forest.forest_stage(num_trees=5, max_depth=4)
    assert stage.getCacheNodeIds()
    kept, walked = (
        [t.toDebugString.split("\n", 1)[1] for t in forest.forest_stage(
            num_trees=5, max_depth=4, params={"cacheNodeIds": keep}).fit(rows).trees]
        for keep in (True, False))
    assert kept == walked


def test_only_the_first_copy_of_a_row_holds_its_conditions():
    held = explain._on_first_copies(pd.Series([["x = 1", "c = a"], ["x = 2", "c = b"]]), 3)
    assert held.tolist() == [["x = 1", "c = a"], None, None, ["x = 2", "c = b"], None, None]


def test_forest_scores_after_an_observation(spark):
    df = _planted(spark, 100)
    model = fit_forest(df, num_trees=3, max_depth=2)
    seen = Observation()
    df.observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get == {"n": 100}
    assert len(score_classes(model, df).collect()) == 100


def test_grid_search_ranks_every_combination(spark):
    df = _planted(spark, 300)
    model, metrics = grid_search(df, {"forest": {"numTrees": [5, 10], "maxDepth": [3]},
                                      "scaler": {"whatever": [1]}})
    rows = metrics.orderBy("rank").collect()
    assert len(rows) == 2 and sorted(r.rank for r in rows) == [1, 2]
    assert all(0 <= r.mean_auc <= 1 and r.std_auc >= 0 for r in rows)
    assert set(json.loads(rows[0].params)) == {"forest.maxDepth", "forest.numTrees"}


def test_incremental_scoring_appends_once(spark):
    df = _planted(spark, 200)
    model = fit_forest(df, num_trees=5, max_depth=3)
    root = run_folder(spark, "incremental-test")
    table = "analytics.current_incremental_test"
    keys = df.select("internal_user_id", "input_date")
    for expected in (200, 0):
        matrix = scoring_matrix(keys, [df.drop("outcome")],
                                registry.current_predictions(spark, table), 3)
        added = registry.score_incremental(model, matrix, 3, root, table)
        assert added.count() == expected
    stored = spark.table(table)
    assert stored.count() == 200
    r = stored.first()
    assert r.score == round(100 * (2 * r.predicted_true - 1)) / 100


def test_register_and_matrix_rules(spark):
    a = spark.createDataFrame([(D, 1, 5)], "cutoff DATE, internal_user_id BIGINT, f INT")
    b = spark.createDataFrame([(D, 1, 6, 7)], "cutoff DATE, internal_user_id BIGINT, g INT, h INT")
    spec = ModelSpec("m", "churn_labels", {"a": [], "b": ["h"]})
    root = run_folder(spark, "registry-test")
    first, row = registry.register_model(spec, {"a": a, "b": b}, root, "analytics.reg_test")
    second, _ = registry.register_model(spec, {"a": a, "b": b}, root, "analytics.reg_test")
    assert (first, second) == (1, 2)
    assert json.loads(row.first().algorithm_details) == {"features": ["f", "g"]}
    labels = spark.createDataFrame([(1, D, True), (2, D, False)],
                                   "internal_user_id BIGINT, input_date DATE, canceled BOOLEAN")
    clash = a.withColumnRenamed("cutoff", "input_date")
    with pytest.raises(ValueError):
        training_matrix(labels, [clash, clash])
    m = training_matrix(labels, [clash]).orderBy("internal_user_id").collect()
    assert [(r.internal_user_id, r.f) for r in m] == [(1, 5), (2, None)]


def test_writers_at_once_get_ids_of_their_own(spark):
    with ThreadPoolExecutor(8) as pool:
        ids = list(pool.map(lambda _: registry.claim_id(spark, "analytics.busy", 4), range(24)))
    assert sorted(ids) == list(range(5, 29))


def test_another_session_loads_a_model_by_its_id(spark):
    df = _planted(spark, 100)
    model = fit_forest(df, num_trees=2, max_depth=2)
    new_id = registry.claim_id(spark, "analytics.by_id", 0)
    registry.save_model(model, registry.home(spark), new_id)
    again = registry.registered_model(spark.newSession(), new_id)
    assert again.metadata() == model.metadata()


def test_two_value_rule_matches_distinct_counts(spark):
    from churnlens.operators.profile import categorical_columns, infer_categoricals
    # Columns made up for the test: two values with nulls, one value, three values, a grade name.
    rows = [(1, 5.0, 0, 1, True, "a"), (2, 5.0, 1, 1, False, "b"), (None, 5.0, 2, 0, None, None),
            (1, None, 0, 0, True, "a")]
    df = spark.createDataFrame(rows, "p INT, q DOUBLE, r INT, s_B INT, b BOOLEAN, t STRING")
    full = {r.column_name for r in infer_categoricals(df).collect() if r.is_categorical}
    assert set(categorical_columns(df, df.columns)) == full == {"p", "b", "t"}


def test_grid_search_equals_whole_pipeline_fitted_per_fold(spark):
    import numpy as np
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from churnlens.modeling import forest as fo
    from churnlens.modeling.split import stratified_folds

    # A noisy label, so that the fold scores differ and stay below 1.
    df = _planted(spark, 240).withColumn("outcome", F.col("x") + 0.8 * F.col("noise") > 0.9)
    # Unsampled single trees are the same whatever the row order, so the
    # search and the plain loop below must agree exactly.
    fixed = {"bootstrap": [False], "featureSubsetStrategy": ["all"], "numTrees": [1]}
    _, metrics = grid_search(df, {"forest": {"maxDepth": [1, 3], **fixed}}, folds=3)
    keys = ("internal_user_id", "input_date")
    categorical, numeric, encoder, classes = fo._roles(df, "outcome", keys)
    data = stratified_folds(fo._training_frame(df, "outcome", classes, numeric, categorical, keys), keys,
                            "label_index", 3, fo.SEED)
    evaluator = BinaryClassificationEvaluator(labelCol="label_index", numBins=0,
                                              rawPredictionCol="probability")
    for depth in (1, 3):
        params = {"maxDepth": depth, "bootstrap": False, "featureSubsetStrategy": "all",
                  "numTrees": 1}
        aucs = []
        for fold in range(3):
            model = fo.without_summary(fo.build_pipeline(encoder, numeric, forest_params=params).fit(
                data.where(F.col("fold") != fold)))
            aucs.append(evaluator.evaluate(model.transform(data.where(F.col("fold") == fold))))
        name = json.dumps({f"forest.{k}": v for k, v in params.items()}, sort_keys=True)
        row = metrics.where(F.col("params") == name).first()
        assert row.mean_auc == pytest.approx(np.mean(aucs), abs=1e-12)
        assert row.std_auc == pytest.approx(np.std(aucs), abs=1e-12)
        assert 0.5 < min(aucs) and max(aucs) < 1


def test_logged_scores_give_back_their_split(spark):
    root, table = run_folder(spark, "log-test"), f"analytics.logged_{uuid.uuid4().hex}"
    scores = "internal_user_id BIGINT, input_date DATE, outcome BOOLEAN, predicted_true DOUBLE, set STRING"
    first = spark.createDataFrame([(1, D, True, 0.9, "train"), (2, D, False, 0.2, "test")], scores)
    second = spark.createDataFrame([(1, D, True, 0.5, "test"), (9, D, False, 0.1, "test")], scores)
    assert sorted(tuple(r) for r in registry.log_predictions(first, 3, root, table).collect()) == [
        (1, D, True, 0.9, "train", 3), (2, D, False, 0.2, "test", 3)]
    assert registry.log_predictions(second, 4, root, table).count() == 2
    matrix = spark.createDataFrame([(1, D, True, 10), (2, D, False, 20), (3, D, True, 30)],
                                   "internal_user_id BIGINT, input_date DATE, outcome BOOLEAN, f INT")
    logged = spark.table(table)
    assert logged.count() == 4

    def rejoined(algorithm, which):
        return sorted(tuple(r) for r in churn_models.rejoin_split(matrix, logged, algorithm, which).collect())

    assert rejoined(3, "test") == [(2, D, False, 20, 0.2, "test")]
    assert rejoined(3, "train") == [(1, D, True, 10, 0.9, "train")]
    assert rejoined(4, "test") == [(1, D, True, 10, 0.5, "test")]  # member 9 isn't in the matrix


def test_temporal_folds_train_on_labels_known_by_then(spark):
    weeks = [D + dt.timedelta(7 * k) for k in range(4)]
    # Made-up members: the outcome follows x; in the last week nobody leaves.
    rows = [(i, w, i % 2 == 0 and w != weeks[3], float(i % 2)) for w in weeks for i in range(20)]
    panel = spark.createDataFrame(rows, "internal_user_id BIGINT, input_date DATE, outcome BOOLEAN, x DOUBLE")
    got = {r.validation_date: (r.n_train, r.n_valid, r.auc)
           for r in churn_models.temporal_folds(panel, [weeks[0], weeks[2], weeks[3]]).collect()}
    assert got == {weeks[0]: (0, 20, None), weeks[2]: (40, 20, 1.0), weeks[3]: (60, 20, None)}


def test_predict_models_scores_each_candidate_once(spark, sf001):
    from churnlens.modeling.churn_models import (
        LAST_OUTCOME_DATE, SCORING_DATE, STANDARD_SPEC, fit_models, predict_models)
    from churnlens.plans.calendar import weekly_input_dates
    from churnlens.operators.asof import Calendar
    from churnlens.plans.cohorts import snapshot_members
    from churnlens.sources.tables import SourceTables

    t = SourceTables(spark, sf001)
    root = run_folder(spark, "predict-test")
    ids = fit_models(t, [STANDARD_SPEC], root, weekly_input_dates(LAST_OUTCOME_DATE, 2),
                     grid={"forest": {"numTrees": [3], "maxDepth": [2]}}).algorithm_ids
    first = predict_models(t, root, ids)
    candidates = snapshot_members(t.members, t.subscription_events, t.menu_boxes,
                                  t.member_discounts, Calendar([SCORING_DATE]))

    def stored():
        return registry.current_predictions(spark).where(F.col("algorithm_id") == ids[0]).count()

    n = first.count()
    assert n == candidates.select("internal_user_id").distinct().count() > 0
    assert first.select("internal_user_id").distinct().count() == n
    assert first.where(~F.col("predicted_true").between(0, 1)).count() == 0
    assert stored() == n
    # A rerun with the same id finds every candidate scored and appends nothing.
    assert predict_models(t, root, ids).count() == 0
    assert stored() == n
