"""The standard churn model: its training rows, model-stage queries and the fit/predict jobs.

Training rows are churn labels at weekly input dates joined to tenure and
referral features at the same cutoffs; the full jobs use the 173-column
snapshot panel instead.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.modeling import registry
from churnlens.modeling.encoders import (
    DummyEncoder, fitted_means, impute_missing, population_variances)
from churnlens.modeling.forest import (
    FittedChurnModel, feature_importances, fit_forest, grid_search, score_classes)
from churnlens.modeling.matrix import (
    ModelSpec, as_model_keys, load_feature_tables, scoring_matrix, select_cohort,
    training_matrix)
from churnlens.modeling.split import binarize_labels, stratified_split
from churnlens.operators.asof import Calendar
from churnlens.operators.profile import category_levels, column_profile, infer_categoricals
from churnlens.plans.calendar import (
    ELIGIBILITY_FOLDS, LAST_OUTCOME_DATE, fold_calendar, weekly_input_dates)
from churnlens.plans.cohorts import (
    churn_labels, eligible_members, eligible_members_by_fold, snapshot_members)
from churnlens.plans.evaluation import roc_auc
from churnlens.plans.features.activity import referral_features
from churnlens.plans.features.boxes import tenure_features
from churnlens.plans.snapshot import SnapshotStore, extract_snapshots, label_snapshots, \
    load_training_panel
from churnlens.session import run_folder
from churnlens.sources.tables import SourceTables

USER = "internal_user_id"
KEYS = ("internal_user_id", "input_date")
SEED = 1100
TRAINING_DATES = Calendar([dt.date(2017, 12, 31), dt.date(2018, 1, 7), dt.date(2018, 1, 14)])
SPLIT_DATES = Calendar([dt.date(2018, 1, 14), dt.date(2018, 1, 21)])
SCORING_DATE = LAST_OUTCOME_DATE
# Boxes placed before this date are the fitting rows of the box-level encoders.
BOX_FIT_BEFORE = dt.date(2017, 7, 1)
DEFAULT_GRID = {"forest": {"numTrees": [20, 50], "maxDepth": [5, 8]}}
STANDARD_SPEC = ModelSpec("churn_forest", "churn_labels", {"feature_snapshot": []})
SMALL_SPEC = ModelSpec("churn_forest", "churn_labels",
                       {"tenure_features": [], "referral_features": []})


def tenure_and_referrals(t: SourceTables, cal: Calendar) -> list[DataFrame]:
    return [as_model_keys(tenure_features(t.members, t.menu_boxes, cal)),
            as_model_keys(referral_features(t.referral_invites, cal))]


def churn_training_rows(t: SourceTables, dates: Calendar = TRAINING_DATES) -> DataFrame:
    """Churn labels at ``dates`` with tenure and referral features at the same cutoffs."""
    labels = churn_labels(t.members, t.subscription_events, t.menu_boxes, t.member_discounts,
                          dates, 7)
    return training_matrix(labels, tenure_and_referrals(t, dates))


def _split_training_rows(t: SourceTables) -> DataFrame:
    return stratified_split(churn_training_rows(t), KEYS, "outcome", 0.2, SEED)


def fitted_churn_forest(t: SourceTables) -> tuple[FittedChurnModel, DataFrame]:
    split = _split_training_rows(t).cache()
    model = fit_forest(split.where(F.col("set") == "train").drop("set"), seed=SEED)
    return model, split


# --------------------------------------------------------------------------- jobs

@dataclass
class FittedSpecs:
    logged: DataFrame
    algorithm_ids: list[int]


def fit_models(t: SourceTables, specs: list[ModelSpec], root: str,
               panel_dates: Calendar | None = None, grid: dict | None = None) -> FittedSpecs:
    """For each spec: register it, grid-search the forest on the panel, save it, log scores.

    The panel is the stored snapshot of each date joined to its churn label.
    Returns the logged train and test rows of every spec and the new algorithm ids.
    """
    dates = panel_dates or weekly_input_dates(LAST_OUTCOME_DATE, 5)
    store = SnapshotStore(f"{root}/store")
    extract_snapshots(t, dates, store)
    label_snapshots(t, dates, store)
    panel = (load_training_panel(t.spark, store, dates.dates)
             .withColumnRenamed("canceled", "outcome"))
    features = panel.drop("outcome").withColumnRenamed("input_date", "cutoff")
    logged, ids = [], []
    for spec in specs:
        alg_id, _ = registry.register_model(spec, {"feature_snapshot": features},
                                            f"{root}/warehouse")
        ids.append(alg_id)
        drops = [c for cols in spec.features.values() for c in cols]
        rows = stratified_split(panel.drop(*drops), KEYS, "outcome", 0.2, SEED).cache()
        model, metrics = grid_search(rows.where(F.col("set") == "train").drop("set"),
                                     grid or DEFAULT_GRID, seed=SEED)
        registry.save_model(model, registry.home(t.spark), alg_id)
        registry.append_table(metrics.withColumn("algorithm_id", F.lit(alg_id).cast("bigint")),
                              registry.GRID_TABLE, f"{root}/warehouse")
        scored = score_classes(model, rows).join(rows.select(*KEYS, "set"), list(KEYS))
        logged.append(registry.log_predictions(scored, alg_id, f"{root}/warehouse"))
        rows.unpersist()
    out = logged[0]
    for more in logged[1:]:
        out = out.unionByName(more)
    return FittedSpecs(out, ids)


def predict_models(t: SourceTables, root: str, algorithm_ids: list[int],
                   scoring_date: dt.date = SCORING_DATE) -> DataFrame:
    """Reload each saved model and score the snapshot members not yet scored by it.

    Candidates are checked against the current predictions before any feature
    is built: the feature rows to score are a subset of the unscored
    candidates, so when no model has one, no snapshot is extracted and
    nothing is written.
    """
    spark = t.spark
    cal = Calendar([scoring_date])
    models = {alg_id: registry.registered_model(spark, alg_id) for alg_id in algorithm_ids}
    cohort = as_model_keys(snapshot_members(t.members, t.subscription_events, t.menu_boxes,
                                            t.member_discounts, cal)).persist()
    try:
        pending = [alg_id for alg_id in algorithm_ids
                   if not scoring_matrix(cohort, [cohort], registry.current_predictions(spark),
                                         alg_id).isEmpty()]
        appended = [spark.createDataFrame([], registry.CURRENT_SCHEMA)]
        if pending:
            store = SnapshotStore(f"{root}/store")
            features = as_model_keys(extract_snapshots(t, cal, store).withColumnRenamed(
                "input_date", "cutoff"))
            for alg_id in pending:
                matrix = scoring_matrix(cohort, [features], registry.current_predictions(spark),
                                        alg_id)
                appended.append(registry.score_incremental(models[alg_id], matrix, alg_id,
                                                           f"{root}/warehouse"))
    finally:
        cohort.unpersist()
    out = appended[0]
    for more in appended[1:]:
        out = out.unionByName(more)
    return out


# --------------------------------------------------------------------------- runnable queries

def run_fit_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit the standard spec on the five-week snapshot panel and log its scores."""
    folder = run_folder(spark, "fit_models")
    return fit_models(SourceTables(spark, root), [STANDARD_SPEC], folder).logged


def run_predict_models(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the standard model, then score the newest snapshot incrementally."""
    t = SourceTables(spark, root)
    folder = run_folder(spark, "predict_models")
    ids = fit_models(t, [STANDARD_SPEC], folder).algorithm_ids
    first = predict_models(t, folder, ids)
    predict_models(t, folder, ids)  # a rerun appends nothing
    return first


def run_select_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Fit-role keys of the eleven-fold eligibility cohort, newest fold used for prediction."""
    t = SourceTables(spark, root)
    folds = fold_calendar(LAST_OUTCOME_DATE, ELIGIBILITY_FOLDS)
    newest = folds[0].input_end
    stacked = eligible_members_by_fold(t.members, t.subscription_events, t.menu_boxes,
                                       t.member_discounts, folds).by_fold
    cohorts = stacked.withColumn(
        "fit_or_predict",
        F.when(F.col("fold_end_date") == F.lit(newest), "predict").otherwise("fit"))
    included = [f.input_end for f in folds[:6]]
    return select_cohort(cohorts, [USER, "fold_end_date"], "fold_end_date", included, "fit")


def run_load_feature_tables(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    cal = Calendar([dt.date(2018, 1, 21)])
    cohort = eligible_members(t.members, t.subscription_events, t.menu_boxes,
                              t.member_discounts, cal)
    return load_feature_tables(referral_features(t.referral_invites, cal), cohort,
                               ["referrals_earned_week", "referrals_sent_week",
                                "referrals_redeemed_week"])


def run_training_matrix(spark: SparkSession, root: str) -> DataFrame:
    return churn_training_rows(SourceTables(spark, root))


def run_infer_categoricals(spark: SparkSession, root: str) -> DataFrame:
    boxes = SourceTables(spark, root).menu_boxes.drop("internal_menu_order_id")
    return infer_categoricals(boxes)


def run_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(SourceTables(spark, root).members)


def run_stratified_split(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    labels = churn_labels(t.members, t.subscription_events, t.menu_boxes, t.member_discounts,
                          SPLIT_DATES, 7)
    return stratified_split(labels, KEYS, "canceled", 0.2, SEED).select(
        USER, "input_date", "canceled", "set")


def run_binarize_labels(spark: SparkSession, root: str) -> DataFrame:
    reviews = SourceTables(spark, root).reviews.where(F.col("value").isNotNull())
    out, classes = binarize_labels(reviews.select("review_id", F.col("value").alias("label")),
                                   "label")
    return out.select("review_id", *[f"label_{c}" for c in classes])


def run_dummy_encode(spark: SparkSession, root: str) -> DataFrame:
    boxes = SourceTables(spark, root).menu_boxes
    fit_rows = boxes.where(F.col("delivery_date") < F.lit(BOX_FIT_BEFORE))
    encoder = DummyEncoder(inputCols=["delivery_schedule_type"]).fit(fit_rows)
    return encoder.transform(boxes.select("internal_menu_order_id", "delivery_schedule_type"))


IMPUTED_BOX_COLUMNS = ["transit_time", "gov", "dessert_plates", "nth_delivery"]


def run_impute_missing(spark: SparkSession, root: str) -> DataFrame:
    boxes = SourceTables(spark, root).menu_boxes
    fit_rows = boxes.where(F.col("delivery_date") < F.lit(BOX_FIT_BEFORE))
    return impute_missing(fit_rows, boxes.select("internal_menu_order_id", *IMPUTED_BOX_COLUMNS),
                          IMPUTED_BOX_COLUMNS)


def run_variance_filter(spark: SparkSession, root: str) -> DataFrame:
    boxes = SourceTables(spark, root).menu_boxes
    fit_rows = boxes.where(F.col("delivery_date") < F.lit(BOX_FIT_BEFORE))
    scheduled = boxes.where(F.col("status") == "scheduled")
    imputed = impute_missing(fit_rows, scheduled.select(
        *IMPUTED_BOX_COLUMNS, F.col("subscription_plates").cast("double"),
        F.col("num_4_portion_main_plates").cast("double")), IMPUTED_BOX_COLUMNS)
    return population_variances(imputed, imputed.columns, 0.0)


DICTIONARY_COLUMNS = ["status", "delivery_schedule_type", "delivery_schedule_name"]


def run_category_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return category_levels(SourceTables(spark, root).menu_boxes, DICTIONARY_COLUMNS)


def impute_encode(df: DataFrame, means: dict[str, float | None], dictionary: DataFrame,
                  categorical: list[str], key: str) -> DataFrame:
    """Numeric nulls to training means, categories to dictionary codes ('nan' for null), else 0.

    The dictionary is one row per (column, level); it is joined per column
    on the level text, so no per-row lookup leaves the JVM.
    """
    out = df.select(key, *[F.coalesce(F.col(c).cast("double"), F.lit(m)).alias(c)
                           for c, m in means.items()], *categorical)
    for c in categorical:
        codes = dictionary.where(F.col("column_name") == c).select(
            F.col("level").alias(f"_{c}_level"), F.col("code").cast("double").alias(f"_{c}_code"))
        out = (out.join(codes,
                        F.coalesce(F.col(c).cast("string"), F.lit("nan")) == F.col(f"_{c}_level"),
                        "left")
               .withColumn(c, F.col(f"_{c}_code")).drop(f"_{c}_level", f"_{c}_code"))
    return out.select(key, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                             for c in list(means) + categorical])


def run_impute_encode(spark: SparkSession, root: str) -> DataFrame:
    boxes = SourceTables(spark, root).menu_boxes
    fit_rows = boxes.where(F.col("delivery_date") < F.lit(BOX_FIT_BEFORE))
    numeric = ["transit_time", "gov", "dessert_plates"]
    categorical = ["status", "delivery_schedule_type"]
    dictionary = category_levels(boxes, categorical)
    return impute_encode(boxes, fitted_means(fit_rows, numeric), dictionary, categorical,
                         "internal_menu_order_id")


def run_fit_forest(spark: SparkSession, root: str) -> DataFrame:
    """Training rows scored by the forest fitted on them."""
    model, split = fitted_churn_forest(SourceTables(spark, root))
    train = split.where(F.col("set") == "train").drop("set")
    return score_classes(model, train).select(*KEYS, "outcome", "predicted_true")


def run_score_classes(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    model, _ = fitted_churn_forest(t)
    return score_classes(model, churn_training_rows(t))


def run_feature_importances(spark: SparkSession, root: str) -> DataFrame:
    model, _ = fitted_churn_forest(SourceTables(spark, root))
    return feature_importances(model, None, spark)


def run_grid_search(spark: SparkSession, root: str) -> DataFrame:
    split = _split_training_rows(SourceTables(spark, root))
    _, metrics = grid_search(split.where(F.col("set") == "train").drop("set"), DEFAULT_GRID,
                             seed=SEED)
    return metrics


def run_register_model(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    cal = Calendar([dt.date(2018, 1, 21)])
    tables = {"tenure_features": tenure_features(t.members, t.menu_boxes, cal),
              "referral_features": referral_features(t.referral_invites, cal)}
    spec = ModelSpec("churn_forest", "churn_labels",
                     {"tenure_features": ["days_from_accepting_terms_to_first_delivery"],
                      "referral_features": []})
    _, row = registry.register_model(spec, tables, run_folder(spark, "register_model"),
                                     "analytics.algorithm_" + run_folder(spark, "ids").rsplit("/", 1)[1])
    return row


def _logged(spark: SparkSession, root: str) -> tuple[SourceTables, DataFrame, int, str]:
    t = SourceTables(spark, root)
    folder = run_folder(spark, "log_predictions")
    model, split = fitted_churn_forest(t)
    cal = Calendar([dt.date(2018, 1, 21)])
    alg_id, _ = registry.register_model(
        SMALL_SPEC, {"tenure_features": tenure_features(t.members, t.menu_boxes, cal),
                     "referral_features": referral_features(t.referral_invites, cal)},
        folder, f"analytics.algorithm_{folder.rsplit('/', 1)[1]}")
    scored = score_classes(model, split).join(split.select(*KEYS, "set"), list(KEYS))
    table = f"analytics.predictions_{folder.rsplit('/', 1)[1]}"
    logged = registry.log_predictions(scored, alg_id, folder, table)
    return t, logged, alg_id, folder


def run_log_predictions(spark: SparkSession, root: str) -> DataFrame:
    return _logged(spark, root)[1]


def run_rejoin_split(spark: SparkSession, root: str) -> DataFrame:
    """Test rows of the logged model: matrix features, outcome and logged score."""
    t, logged, alg_id, _ = _logged(spark, root)
    return rejoin_split(churn_training_rows(t), logged, alg_id, "test")


def rejoin_split(matrix: DataFrame, predictions: DataFrame, algorithm_id: int, which: str,
                 keys=KEYS) -> DataFrame:
    """Rebuild the train or test rows of a logged model from the stored ``set`` column."""
    logged = (predictions.where((F.col("algorithm_id") == algorithm_id) & (F.col("set") == which))
              .select(*keys, "predicted_true", "set"))
    return matrix.join(logged, list(keys))


def _incremental(spark: SparkSession, root: str, reload: bool) -> DataFrame:
    t = SourceTables(spark, root)
    folder = run_folder(spark, "score_incremental")
    model, _ = fitted_churn_forest(t)
    alg_id = 1
    registry.save_model(model, folder, alg_id)
    if reload:
        model = registry.load_model(spark, folder, alg_id)
    cal = Calendar([SCORING_DATE])
    cohort = as_model_keys(snapshot_members(t.members, t.subscription_events, t.menu_boxes,
                                            t.member_discounts, cal))
    table = f"analytics.current_{folder.rsplit('/', 1)[1]}"
    matrix = scoring_matrix(cohort, tenure_and_referrals(t, cal),
                            registry.current_predictions(spark, table), alg_id)
    appended = registry.score_incremental(model, matrix, alg_id, folder, table)
    again = scoring_matrix(cohort, tenure_and_referrals(t, cal),
                           registry.current_predictions(spark, table), alg_id)
    registry.score_incremental(model, again, alg_id, folder, table)
    return appended


def run_score_incremental(spark: SparkSession, root: str) -> DataFrame:
    return _incremental(spark, root, reload=False)


def run_score_saved_models(spark: SparkSession, root: str) -> DataFrame:
    return _incremental(spark, root, reload=True)


def temporal_folds(panel: DataFrame, validation_dates, offset: int = 7,
                   label: str = "outcome", parallelism: int = 4) -> DataFrame:
    """For each validation date v: fit on rows labelled by v, measure ROC AUC on date v.

    The dates are independent, so their fits run as concurrent Spark jobs,
    ``parallelism`` at a time.
    """
    spark = panel.sparkSession

    def fold(v) -> tuple:
        train = panel.where(F.date_add("input_date", offset) <= F.lit(v))
        valid = panel.where(F.col("input_date") == F.lit(v))
        n_train, n_valid = train.count(), valid.count()
        auc = None
        if n_train and train.select(label).distinct().count() == 2:
            model = fit_forest(train, label=label, seed=SEED)
            scored = score_classes(model, valid).select("outcome", "predicted_true")
            auc = roc_auc(scored, "outcome", "predicted_true").first()["auc"]
        return v, n_train, n_valid, auc

    with ThreadPoolExecutor(max(1, parallelism)) as pool:
        rows = list(pool.map(fold, validation_dates))
    return spark.createDataFrame(
        rows, "validation_date DATE, n_train BIGINT, n_valid BIGINT, auc DOUBLE")


def run_temporal_folds(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    dates = weekly_input_dates(LAST_OUTCOME_DATE, 12)
    panel = churn_training_rows(t, dates).cache()
    return temporal_folds(panel, dates.dates[-5:])


# --------------------------------------------------------------------------- reference SQL

def _dates_sql(dates) -> str:
    return "SELECT unnest([" + ", ".join(f"DATE '{d.isoformat()}'" for d in dates) + "]) AS cutoff"


def _replace_cutoffs(sql: str, dates) -> str:
    from churnlens.plans.calendar import WEEKLY_CUTOFFS_SQL
    return sql.replace(WEEKLY_CUTOFFS_SQL, _dates_sql(dates))


def _module_sql():
    from churnlens.plans import cohorts
    from churnlens.plans.features import activity, boxes
    return cohorts, activity, boxes


_cohorts, _activity, _boxes = _module_sql()

SELECT_COHORT_SQL = "SELECT * FROM (" + _cohorts.ELIGIBLE_MEMBERS_BY_FOLD_SQL + ") e " + \
    "WHERE e.fold_end_date IN (" + ", ".join(
        f"DATE '{f.input_end.isoformat()}'"
        for f in fold_calendar(LAST_OUTCOME_DATE, ELIGIBILITY_FOLDS)[1:6]) + ")"
SELECT_COHORT_SQL = ("SELECT DISTINCT internal_user_id, fold_end_date FROM ("
                     + SELECT_COHORT_SQL + ") s")

LOAD_FEATURE_TABLES_SQL = f"""
WITH r AS ({_replace_cutoffs(_activity.REFERRAL_FEATURES_SQL, [dt.date(2018, 1, 21)])}),
e AS ({_replace_cutoffs(_cohorts.ELIGIBLE_MEMBERS_SQL, [dt.date(2018, 1, 21)])})
SELECT r.* EXCLUDE (referrals_earned_week, referrals_sent_week, referrals_redeemed_week)
FROM r WHERE EXISTS (SELECT 1 FROM e WHERE e.cutoff = r.cutoff
                     AND e.internal_user_id = r.internal_user_id)
"""

_TRAINING_SQL_DATES = TRAINING_DATES.dates
TRAINING_MATRIX_SQL = f"""
WITH labels AS ({_cohorts._snapshot_members_sql(
    _dates_sql(TRAINING_DATES.union(TRAINING_DATES.shifted(7)).dates))}
  SELECT s.cutoff AS input_date, s.internal_user_id,
    NOT EXISTS (SELECT 1 FROM snap n WHERE n.internal_user_id = s.internal_user_id
                AND n.cutoff = s.cutoff + 7) AS outcome
  FROM snap s WHERE s.cutoff IN ({", ".join(f"DATE '{d}'" for d in _TRAINING_SQL_DATES)})),
tenure AS ({_replace_cutoffs(_boxes.TENURE_FEATURES_SQL, _TRAINING_SQL_DATES)}),
ref AS ({_replace_cutoffs(_activity.REFERRAL_FEATURES_SQL, _TRAINING_SQL_DATES)})
SELECT l.internal_user_id, l.input_date, l.outcome,
  t.* EXCLUDE (cutoff, internal_user_id), r.* EXCLUDE (cutoff, internal_user_id)
FROM labels l
LEFT JOIN tenure t ON t.cutoff = l.input_date AND t.internal_user_id = l.internal_user_id
LEFT JOIN ref r ON r.cutoff = l.input_date AND r.internal_user_id = l.internal_user_id
"""


def _distinct_count_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(DISTINCT CAST({c} AS VARCHAR)) AS n_distinct "
        f"FROM {table}" for c in columns)


_MEMBER_COLUMNS = ["internal_user_id", "external_id", "email", "prospect_created_at",
                   "source_created_at", "accepted_terms", "prospect_source_domain",
                   "who_referred_me", "first_hit_utm_medium", "last_hit_utm_medium"]
COLUMN_PROFILE_SQL = f"""
SELECT p.column_name, p.n_distinct, (SELECT count(*) FROM members) AS n_rows,
       {len(_MEMBER_COLUMNS)} AS n_columns
FROM ({_distinct_count_sql("members", _MEMBER_COLUMNS)}) p
"""

_BOX_COLUMNS = ["internal_user_id", "delivery_date", "menu_order_placed", "status",
                "delivery_schedule_type", "delivery_schedule_name", "nth_delivery",
                "shipping_address_id", "shipping_address_line_1", "shipping_city",
                "shipping_state", "shipping_zip_code", "transit_time", "gov",
                "subscription_plates", "dessert_plates", "num_2_portion_main_plates",
                "num_3_portion_main_plates", "num_4_portion_main_plates", "locked_at",
                "has_overridden_shipping_address", "has_overridden_delivery_date"]
_BOX_TEXT = ["status", "delivery_schedule_type", "delivery_schedule_name",
             "shipping_address_line_1", "shipping_city", "shipping_state", "shipping_zip_code"]
INFER_CATEGORICALS_SQL = f"""
SELECT p.column_name,
  p.column_name IN ({", ".join(f"'{c}'" for c in _BOX_TEXT)})
    OR (p.n_distinct = 2 AND NOT regexp_matches(p.column_name, '_[ABCDF]$')) AS is_categorical,
  p.n_distinct
FROM ({_distinct_count_sql("menu_boxes", _BOX_COLUMNS)}) p
"""

BINARIZE_LABELS_SQL = """
SELECT review_id, CAST(value = 1 AS INTEGER) AS label_1, CAST(value = 2 AS INTEGER) AS label_2,
  CAST(value = 3 AS INTEGER) AS label_3, CAST(value = 4 AS INTEGER) AS label_4,
  CAST(value = 5 AS INTEGER) AS label_5
FROM reviews WHERE value IS NOT NULL
"""

DUMMY_ENCODE_SQL = """
SELECT internal_menu_order_id,
  CAST(coalesce(delivery_schedule_type = 'gift', false) AS INTEGER) AS delivery_schedule_type_gift,
  CAST(coalesce(delivery_schedule_type = 'normal', false) AS INTEGER) AS delivery_schedule_type_normal,
  CAST(coalesce(delivery_schedule_type = 'one_time', false) AS INTEGER)
    AS delivery_schedule_type_one_time,
  CAST(delivery_schedule_type IS NULL AS INTEGER) AS delivery_schedule_type_nan
FROM menu_boxes
"""

_FIT = f"(SELECT * FROM menu_boxes WHERE delivery_date < DATE '{BOX_FIT_BEFORE.isoformat()}')"

IMPUTE_MISSING_SQL = f"""
SELECT internal_menu_order_id,
  coalesce(CAST(transit_time AS DOUBLE), (SELECT avg(transit_time) FROM {_FIT})) AS transit_time,
  coalesce(CAST(gov AS DOUBLE), (SELECT avg(CAST(gov AS DOUBLE)) FROM {_FIT})) AS gov,
  coalesce(CAST(dessert_plates AS DOUBLE), (SELECT avg(dessert_plates) FROM {_FIT})) AS dessert_plates,
  coalesce(CAST(nth_delivery AS DOUBLE), (SELECT avg(nth_delivery) FROM {_FIT})) AS nth_delivery
FROM menu_boxes
"""

VARIANCE_FILTER_SQL = f"""
WITH i AS (
  SELECT
    coalesce(CAST(transit_time AS DOUBLE), (SELECT avg(transit_time) FROM {_FIT})) AS transit_time,
    coalesce(CAST(gov AS DOUBLE), (SELECT avg(CAST(gov AS DOUBLE)) FROM {_FIT})) AS gov,
    coalesce(CAST(dessert_plates AS DOUBLE), (SELECT avg(dessert_plates) FROM {_FIT})) AS dessert_plates,
    coalesce(CAST(nth_delivery AS DOUBLE), (SELECT avg(nth_delivery) FROM {_FIT})) AS nth_delivery,
    CAST(subscription_plates AS DOUBLE) AS subscription_plates,
    CAST(num_4_portion_main_plates AS DOUBLE) AS num_4_portion_main_plates
  FROM menu_boxes WHERE status = 'scheduled'),
v AS (
  SELECT 'transit_time' AS column_name, var_pop(transit_time) AS variance FROM i UNION ALL
  SELECT 'gov', var_pop(gov) FROM i UNION ALL
  SELECT 'dessert_plates', var_pop(dessert_plates) FROM i UNION ALL
  SELECT 'nth_delivery', var_pop(nth_delivery) FROM i UNION ALL
  SELECT 'subscription_plates', var_pop(subscription_plates) FROM i UNION ALL
  SELECT 'num_4_portion_main_plates', var_pop(num_4_portion_main_plates) FROM i)
SELECT column_name, variance, coalesce(variance > 0, false) AS kept FROM v
"""


def _levels_sql(columns) -> str:
    union = " UNION ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM menu_boxes "
        f"WHERE {c} IS NOT NULL UNION SELECT '{c}', 'nan'" for c in columns)
    return (f"SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name "
            f"ORDER BY level) - 1 AS INTEGER) AS code FROM ({union}) u")


CATEGORY_DICTIONARY_SQL = _levels_sql(DICTIONARY_COLUMNS)

IMPUTE_ENCODE_SQL = f"""
WITH d AS ({_levels_sql(["status", "delivery_schedule_type"])})
SELECT b.internal_menu_order_id,
  coalesce(CAST(b.transit_time AS DOUBLE), (SELECT avg(transit_time) FROM {_FIT}), 0) AS transit_time,
  coalesce(CAST(b.gov AS DOUBLE), (SELECT avg(CAST(gov AS DOUBLE)) FROM {_FIT}), 0) AS gov,
  coalesce(CAST(b.dessert_plates AS DOUBLE), (SELECT avg(dessert_plates) FROM {_FIT}), 0)
    AS dessert_plates,
  coalesce(CAST(s.code AS DOUBLE), 0) AS status,
  coalesce(CAST(t.code AS DOUBLE), 0) AS delivery_schedule_type
FROM menu_boxes b
LEFT JOIN d s ON s.column_name = 'status' AND s.level = coalesce(b.status, 'nan')
LEFT JOIN d t ON t.column_name = 'delivery_schedule_type'
 AND t.level = coalesce(b.delivery_schedule_type, 'nan')
"""


def run_explain_rows(spark: SparkSession, root: str) -> DataFrame:
    """Five strongest local weights for every scored row of the standard small model."""
    from churnlens.modeling.explain import explain_rows
    model, split = fitted_churn_forest(SourceTables(spark, root))
    train = split.where(F.col("set") == "train")
    return explain_rows(model, train, split, KEYS, n_features=5, seed=SEED)
