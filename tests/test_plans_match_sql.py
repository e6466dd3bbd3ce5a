"""Each plan equals its plain-SQL statement (run by DuckDB) on two data sets.

sf0.01 is a regular sample; ``odd`` is a small copy with nulls, repeated
rows and repeated keys.
"""

import importlib

import pytest

from tests.compare import assert_same

PLANS = {
    "churnlens.plans.cohorts": [
        "active_members", "active_members_by_code", "latest_state_as_of",
        "discount_exclusions", "staff_email_filter", "eligible_members",
        "eligible_members_by_fold", "snapshot_members", "churn_labels", "weekly_churn_rate"],
    "churnlens.plans.features.boxes": [
        "delivery_cohorts", "box_slots", "early_order_rate", "order_features",
        "recipe_features", "tenure_features", "delivery_defaults", "zip_demographics",
        "split_and_aggregate"],
    "churnlens.plans.features.activity": [
        "preference_flags", "referral_features", "rating_features", "credit_features",
        "service_issue_features", "browse_activity", "action_activity",
        "acquisition_traits", "state_trait_event"],
    "churnlens.plans.evaluation": [
        "confusion_matrix", "binary_at_k", "precision_recall_by_population", "roc_auc",
        "roc_auc_binned"],
    "churnlens.plans.folds": ["extract_fold_features", "extract_fold_outcomes", "feature_drift"],
    "churnlens.plans.exchange": ["write_csv_dataset", "read_csv_dataset"],
    "churnlens.modeling.churn_models": [
        "select_cohort", "load_feature_tables", "training_matrix", "column_profile",
        "infer_categoricals", "binarize_labels", "dummy_encode", "impute_missing",
        "variance_filter", "category_dictionary", "impute_encode"],
    "churnlens.plans.publish": ["publish_eligible_cohort", "run_parameterized_sql"],
    "churnlens.streaming.activity_stream": ["activity_days_stream"],
}

CASES = [(m, n) for m, names in PLANS.items() for n in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_plan_matches_sql(spark, module, name, dataset):
    from tests.conftest import scale_dir
    root = scale_dir(dataset)
    mod = importlib.import_module(module)
    runner = getattr(mod, name if name.startswith("run_") else f"run_{name}")
    df = runner(spark, root)
    assert_same(df, root, getattr(mod, f"{name.upper()}_SQL"))
