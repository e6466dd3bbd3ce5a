"""Results on small rows built for cases that real exports hold now and then."""

import datetime as dt

from churnlens.functions import json_text, quoted_token
from churnlens.modeling.forest import fit_forest, score_classes
from churnlens.modeling.split import stratified_split
from churnlens.operators.asof import Calendar
from churnlens.plans.evaluation import binary_at_k, roc_auc, roc_auc_binned
from churnlens.plans.features.payment import payment_card
from churnlens.plans.retention import retention_by_signup_month
from churnlens.sources.snapshots import read_snapshots, write_snapshots


def _training_rows(spark, partitions):
    domains = ["a.com", "nan", None, "b`c.org"]
    rows = [(i, dt.date(2018, 1, 7), domains[i % 4], float(i % 7), i % 4 == 0) for i in range(400)]
    return spark.createDataFrame(
        rows, "internal_user_id long, input_date date, domain string, x double, outcome boolean"
    ).repartition(partitions)


def test_forest_takes_any_text_and_repeats_itself(spark):
    scores = []
    for partitions in (1, 5):
        model = fit_forest(_training_rows(spark, partitions), num_trees=5, max_depth=3)
        assert {"domain_a.com", "domain_nan", "domain_b`c.org", "x"} <= set(model.features)
        scores.append(sorted(map(tuple, score_classes(
            model, _training_rows(spark, 2)).select("internal_user_id", "predicted_true").collect())))
    assert scores[0] == scores[1]
    assert all((p > 0.5) == (i % 4 == 0) for i, p in scores[0])


def test_many_levels(spark):
    rows = [(i, dt.date(2018, 1, 7), f"level {i}", i % 2 == 0) for i in range(12_000)]
    train = spark.createDataFrame(
        rows, "internal_user_id long, input_date date, city string, outcome boolean")
    assert len(fit_forest(train, num_trees=1, max_depth=1).levels["city"]) == 12_000


def test_json_text_takes_whole_objects_only(spark):
    rows = ['{"new_dislikes": ["fish"]}', "{'new_dislikes': ['fish']}",
            '{"new_dislikes": ["fish"]} and more', '{"new_dislikes": "fish"}', "", None, "{}"]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, p string")
    found = df.select("i", quoted_token(json_text("p", "new_dislikes"), "fish")).orderBy("i")
    assert [r[1] for r in found.collect()] == [True, False, False, True, False, False, False]


def test_top_k_position_is_exact(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(100)], "i int, score double")
    for k in (29, 57, 10):
        assert binary_at_k(df, "score", k).where("flag = 1").count() == k


def test_binned_auc_stands_an_outlier(spark):
    rows = [(float(i % 97) + (i % 3 == 0) * 20, i % 3 == 0) for i in range(3000)] + [(1e12, False)]
    df = spark.createDataFrame(rows, "score double, label boolean")
    exact, binned = (f(df, "label", "score").first()["auc"] for f in (roc_auc, roc_auc_binned))
    assert abs(exact - binned) < 0.01


def test_split_keeps_rows_without_a_label(spark):
    df = spark.createDataFrame([(i, None if i % 5 == 0 else i % 2) for i in range(100)],
                               "id int, label int")
    split = stratified_split(df, ["id"], "label")
    assert split.count() == 100
    assert split.where("label is null and set = 'test'").count() == 4


def test_a_date_without_rows_replaces_its_snapshot(spark, tmp_path):
    days = [dt.date(2018, 1, 7), dt.date(2018, 1, 14)]
    both = spark.createDataFrame([(1, days[0]), (2, days[1])], "id int, input_date date")
    place = str(tmp_path / "snapshots")
    write_snapshots(both, place, dates=days)
    write_snapshots(both.where("id = 1"), place, dates=days)
    assert [r["id"] for r in read_snapshots(spark, place, days).collect()] == [1]


def test_payment_card_takes_the_newest_typed_profile(spark):
    at = dt.datetime
    rows = [(1, at(2018, 1, 1), "debit"), (1, at(2018, 1, 3), None), (1, at(2018, 1, 9), "gift"),
            (2, at(2018, 1, 2), "debit"), (2, at(2018, 1, 2), "credit"), (3, at(2018, 2, 1), "gift")]
    profiles = spark.createDataFrame(rows, "user_id long, updated_at timestamp_ntz, card_type string")
    found = payment_card(profiles, Calendar([dt.date(2018, 1, 7)])).collect()
    assert {(r["internal_user_id"], r["card_type"]) for r in found} == {(1, "debit"), (2, "credit")}


def test_retention_counts_members_who_come_back(spark):
    at = dt.datetime
    members = spark.createDataFrame([(1, at(2018, 1, 5)), (2, at(2018, 1, 9)), (3, None)],
                                    "internal_user_id long, source_created_at timestamp_ntz")
    events = spark.createDataFrame(
        [(1, at(2018, 1, 5), "activation"), (1, at(2018, 2, 5), "cancelation"),
         (1, at(2018, 3, 5), "reactivation")],
        "internal_user_id long, subscription_changed_at timestamp_ntz, "
        "subscription_status_change_event string")
    rows = retention_by_signup_month(members, events).orderBy("months_since").collect()
    assert [(r["months_since"], r["members"], r["active"], r["retained"]) for r in rows] == [
        (0, 2, 1, 0.5), (1, 2, 0, 0.0), (2, 2, 1, 0.5)]
