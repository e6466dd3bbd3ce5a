"""The snapshot holds each feature block's own values, and defaults where a member has none."""

import datetime as dt

import pytest

from churnlens.operators.asof import CUTOFF
from churnlens.plans import cohorts, snapshot
from churnlens.plans.calendar import WEEKLY_CUTOFFS
from churnlens.plans.features import activity, boxes
from churnlens.session import run_folder
from churnlens.sources.snapshots import write_snapshots
from tests.compare import _norm, sql_rows

USER = "internal_user_id"
BLOCKS = [boxes.TENURE_FEATURES_SQL, boxes.DELIVERY_DEFAULTS_SQL, boxes.EARLY_ORDER_RATE_SQL,
          boxes.ORDER_FEATURES_SQL, boxes.RECIPE_FEATURES_SQL, boxes.ZIP_DEMOGRAPHICS_SQL,
          activity.PREFERENCE_FLAGS_SQL, activity.REFERRAL_FEATURES_SQL,
          activity.RATING_FEATURES_SQL, activity.CREDIT_FEATURES_SQL,
          activity.SERVICE_ISSUE_FEATURES_SQL]


def at_last_cutoff(root: str, sql: str) -> dict:
    """Each member's values at the newest cutoff."""
    names, rows = sql_rows(root, f"SELECT * FROM ({sql}) b WHERE {CUTOFF} = DATE '{WEEKLY_CUTOFFS.last}'")
    found = {r[names.index(USER)]: dict(zip(names, r)) for r in rows}
    assert len(found) == len(rows)
    return found | {None: dict.fromkeys(names)}


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return {r[USER]: r.asDict() for r in snapshot.run_feature_snapshot(spark, sf001).collect()}


def test_members_are_those_with_tenure_and_early_orders(rows, sf001):
    expected = set(at_last_cutoff(sf001, cohorts.SNAPSHOT_MEMBERS_SQL))
    for sql in (boxes.TENURE_FEATURES_SQL, boxes.EARLY_ORDER_RATE_SQL):
        expected &= set(at_last_cutoff(sf001, sql))
    assert set(rows) == expected - {None} and rows


def test_values_come_from_their_blocks(rows, sf001):
    compared, some = set(), next(iter(rows.values()))
    for sql in BLOCKS:
        block = at_last_cutoff(sf001, sql)
        columns = [c for c in block[None] if c in some and c not in (CUTOFF, USER)]
        compared.update(columns)
        for user, row in rows.items():
            for c in columns:
                want = block.get(user, block[None])[c]
                if want is None and c in snapshot.DEFAULTED:
                    want = 0
                assert _norm(row[c], 6) == pytest.approx(_norm(want, 6)), (user, c)
    assert len(compared) > 140
    assert all(row[c] is not None for row in rows.values() for c in snapshot.DEFAULTED)


def test_panel_joins_each_snapshot_to_its_own_label(spark):
    store = snapshot.SnapshotStore(run_folder(spark, "panel-test"))
    first, second, third = (dt.date(2018, 1, d) for d in (7, 14, 21))
    features = [(first, 1, 10), (first, 2, 20), (second, 1, 11), (third, 1, 12)]
    labels = [(first, 1, False), (second, 1, True), (second, 3, False), (third, 1, False)]
    write_snapshots(spark.createDataFrame(features, f"input_date DATE, {USER} BIGINT, f INT"), store.snapshots)
    write_snapshots(spark.createDataFrame(labels, f"input_date DATE, {USER} BIGINT, canceled BOOLEAN"),
                    store.labels(7))
    panel = snapshot.load_training_panel(spark, store, [first, second]).select("input_date", USER, "f", "canceled")
    assert sorted(tuple(r) for r in panel.collect()) == [(first, 1, 10, False), (second, 1, 11, True)]
