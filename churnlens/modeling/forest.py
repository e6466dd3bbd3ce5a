"""The churn classifier: indicators, mean imputation, constant-column removal, random forest.

Everything is a Spark ML stage, so fitting, cross-validation and scoring run
on the cluster; only fitted statistics (levels, means, trees) reach the
driver.  Class labels are kept in sorted order with the fitted pipeline.
"""

from __future__ import annotations

import itertools
import json
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    OneHotEncoder, StringIndexer, StringIndexerModel, VarianceThresholdSelectorModel,
    VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.modeling.encoders import (
    LEVEL, fitted_means, indicator_name, marked_level, mean_imputer, unmarked_level,
    variance_selector)
from churnlens.modeling.split import sorted_classes, stratified_folds

SEED = 1100
NUM_TREES = 50
MAX_DEPTH = 8
FOREST_NODE_MEMORY_MB = 1024
# Rows of a forest's task.  Each task keeps and sends statistics of its own for every tree node, so many
# small tasks cost far more than their rows.
ROWS_PER_TASK = 20_000
IMPUTED = "__imputed"
INDEX, INDICATORS = "__index", "__indicators"


@dataclass
class FittedChurnModel:
    """A fitted pipeline with its sorted class labels and the names of the features it uses."""
    pipeline: PipelineModel
    classes: list
    label: str
    features: list[str]
    categorical: list[str]
    numeric: list[str]

    @property
    def forest(self):
        return self.pipeline.stages[-1]

    @property
    def levels(self) -> dict[str, list[str]]:
        """The levels of each categorical column that the fit has seen, nulls left out."""
        found = _levels(self.pipeline.stages[0])
        return {c: [v for v in values if v is not None] for c, values in found.items()}

    def metadata(self) -> str:
        return json.dumps({"classes": self.classes, "label": self.label,
                           "features": self.features, "categorical": self.categorical,
                           "numeric": self.numeric}, default=str)


def feature_roles(df: DataFrame, exclude: Sequence[str]) -> tuple[list[str], list[str]]:
    """The categorical columns (texts) and the numeric ones (numbers and booleans), without keys and label.

    Columns of other types are no features.
    """
    fields = [f for f in df.schema.fields if f.name not in set(exclude)]
    return ([f.name for f in fields if isinstance(f.dataType, T.StringType)],
            [f.name for f in fields if isinstance(f.dataType, (T.NumericType, T.BooleanType))])


def label_index(label: str, classes: Sequence) -> F.Column:
    """0-based position of the label among the sorted classes."""
    expr = None
    for i, c in enumerate(classes):
        cond = F.col(label) == F.lit(c)
        expr = F.when(cond, float(i)) if expr is None else expr.when(cond, float(i))
    return expr


def prepared(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """The columns that the pipeline reads.

    Numeric features become double (booleans and decimals included), and categories marked text
    (see :func:`~churnlens.modeling.encoders.marked_level`).
    """
    return df.withColumns({
        **{c: F.col(c).cast("double") for c in numeric},
        **{f"{c}{LEVEL}": marked_level(c) for c in categorical}})


def _levels(stage) -> dict[str, list[str | None]]:
    if not isinstance(stage, StringIndexerModel):
        return {}
    return {c.removesuffix(LEVEL): [unmarked_level(v) for v in values]
            for c, values in zip(stage.getInputCols(), stage.labelsArray)}


def preparation_stages(indexer: StringIndexerModel | None, numeric: Sequence[str]) -> list:
    """The stages before the forest: indicators, imputer, assembler and variance filter.

    Indicators are one sparse vector per column, with a place for every level and for null; a
    level not seen at fit time is all zeros.

    None of them depends on the forest's parameters, so a search fits them
    once per fold and shares the result between parameter combinations.
    """
    stages, indicators = [], []
    if indexer:
        indexes = indexer.getOutputCols()
        indicators = [c.removesuffix(INDEX) + INDICATORS for c in indexes]
        stages += [indexer, OneHotEncoder(inputCols=indexes, outputCols=indicators)]
    if numeric:
        stages.append(mean_imputer(numeric, IMPUTED))
    assembler = VectorAssembler(
        inputCols=[f"{c}{IMPUTED}" for c in numeric] + indicators,
        outputCol="features", handleInvalid="keep")
    selector = variance_selector(0.0, features="features", output="selected")
    return stages + [assembler, selector]


def forest_stage(seed: int = SEED, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                 params: dict | None = None) -> RandomForestClassifier:
    """The forest on the selected features; ``params`` overrides any of its options by name."""
    # More node statistics per pass means fewer passes over the data per tree level.  With each row's node
    # kept, a pass need not walk down every tree again; the trees are the same.
    forest = RandomForestClassifier(featuresCol="selected", labelCol="label_index", seed=seed,
                                    numTrees=num_trees, maxDepth=max_depth, cacheNodeIds=True,
                                    maxMemoryInMB=FOREST_NODE_MEMORY_MB)
    if params:
        forest = forest.copy({forest.getParam(k): v for k, v in params.items()})
    return forest


def build_pipeline(indexer: StringIndexerModel | None, numeric: Sequence[str], seed: int = SEED,
                   num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH,
                   forest_params: dict | None = None) -> Pipeline:
    """Indicators (levels fixed from the training rows), imputer, assembler, variance filter, forest.

    The levels are learned once from all training rows, so every
    cross-validation fold assembles the same columns; a level absent from a
    fold is simply a zero column there.
    """
    forest = forest_stage(seed, num_trees, max_depth, forest_params)
    return Pipeline(stages=preparation_stages(indexer, numeric) + [forest])


def _labelled(df, label, classes, numeric, categorical):
    return prepared(df, numeric, categorical).withColumn("label_index", label_index(label, classes))


def _training_frame(df, label, classes, numeric, categorical, keys):
    """Labelled rows as the pipeline reads them, in an order that depends on their keys alone."""
    return _dealt(_labelled(df, label, classes, numeric, categorical), keys, _forest_tasks(df))


def _forest_tasks(df: DataFrame) -> int:
    """Over how many tasks a forest on these rows is spread."""
    return max(1, math.ceil(df.count() / ROWS_PER_TASK))


def _forests_at_once(cores: int, tasks: int, most: int) -> int:
    """How many forests of ``tasks`` tasks each are fitted at a time: two tasks for each core.

    While one forest waits for its last tasks or for its next level, another uses the idle cores.
    """
    return max(1, min(most, math.ceil(2 * cores / tasks)))


def _dealt(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Deal rows out by key.

    A forest draws its samples by partition.  Their number depends on that of the rows alone, so equal
    rows give equal trees however they were stored and whatever the session's settings.
    """
    return rows.repartition(tasks, *keys).sortWithinPartitions(*keys)


def _roles(train: DataFrame, label: str, keys: Sequence[str]):
    categorical, numeric = feature_roles(train, [*keys, label])
    means = fitted_means(train, numeric)
    numeric = [c for c in numeric if means[c] is not None]
    indexer = None
    if categorical:
        indexer = StringIndexer(
            inputCols=[f"{c}{LEVEL}" for c in categorical], handleInvalid="keep",
            outputCols=[f"{c}{INDEX}" for c in categorical], stringOrderType="alphabetAsc"
        ).fit(prepared(train, [], categorical))
    return categorical, numeric, indexer, sorted_classes(train, label)


def fit_forest(train: DataFrame, label: str = "outcome",
               keys: Sequence[str] = ("internal_user_id", "input_date"), seed: int = SEED,
               num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH) -> FittedChurnModel:
    """Fit the classifier on ``train``; keys and the label are never features.

    Columns that are entirely missing in the training rows are left out (their
    mean cannot be learned).
    """
    train = train.persist()
    try:
        categorical, numeric, indexer, classes = _roles(train, label, keys)
        data = _training_frame(train, label, classes, numeric, categorical, keys)
        model = build_pipeline(indexer, numeric, seed, num_trees, max_depth).fit(data)
    finally:
        train.unpersist()
    return _wrap(model, classes, label, categorical, numeric)


def without_summary(model):
    """The same fitted model without its training summary.

    Spark sends a model to its tasks.  A summary refers to the session, which may hold listeners
    that can't be sent, such as those of an ``Observation``; copies leave it behind.
    """
    return model.copy()


def _stage(model: PipelineModel, kind):
    return next(s for s in model.stages if isinstance(s, kind))


def _wrap(model: PipelineModel, classes, label, categorical, numeric) -> FittedChurnModel:
    model = without_summary(model)
    assembled = [*numeric, *(indicator_name(c, v)
                             for c, values in _levels(model.stages[0]).items() for v in values)]
    selected = _stage(model, VarianceThresholdSelectorModel).selectedFeatures
    names = [assembled[i] for i in selected]
    return FittedChurnModel(model, list(classes), label, names, list(categorical), list(numeric))


def score_classes(model: FittedChurnModel, df: DataFrame,
                  keys: Sequence[str] = ("internal_user_id", "input_date")) -> DataFrame:
    """Keys, the known outcome (null if absent) and class probabilities.

    Two classes give one ``predicted_{second class}`` column; more give one per class.
    """
    missing = [c for c in model.categorical + model.numeric if c not in df.columns]
    data = df.withColumns({c: F.lit(None).cast("string") for c in missing})
    scored = model.pipeline.transform(prepared(data, model.numeric, model.categorical))
    probs = vector_to_array("probability")
    names = [str(c).lower() if isinstance(c, bool) else str(c) for c in model.classes]
    outcome = (F.col(model.label) if model.label in df.columns
               else F.lit(None).cast("boolean")).alias(model.label)
    if len(model.classes) == 2:
        cols = [probs[1].alias(f"predicted_{names[1]}")]
    else:
        cols = [probs[i].alias(f"predicted_{n}") for i, n in enumerate(names)]
    return scored.select(*keys, outcome, *cols)


def feature_importances(model: FittedChurnModel, top_n: int | None = None,
                        spark: SparkSession | None = None) -> DataFrame:
    """Impurity importance per used feature, its population std over trees, and its rank."""
    forest = model.forest
    overall = forest.featureImportances.toArray()
    per_tree = np.array([t.featureImportances.toArray() for t in forest.trees])
    std = per_tree.std(axis=0) if len(per_tree) else np.zeros_like(overall)
    order = sorted(range(len(model.features)), key=lambda i: (-overall[i], model.features[i]))
    rows = [(model.features[i], float(overall[i]), float(std[i]), rank + 1)
            for rank, i in enumerate(order) if top_n is None or rank < top_n]
    spark = spark or SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "feature STRING, importance DOUBLE, std DOUBLE, rank INT")


def grid_search(train: DataFrame, grid: dict[str, dict[str, list]], label: str = "outcome",
                keys: Sequence[str] = ("internal_user_id", "input_date"), folds: int = 5,
                seed: int = SEED, parallelism: int = 8) -> tuple[FittedChurnModel, DataFrame]:
    """Cross-validate every grid combination over the whole pipeline; refit the best.

    ``grid`` is {step: {option: values}}; only the ``forest`` step exists, and
    entries for other steps are ignored.  Folds are stratified by the label.
    In each fold the preparation stages are fitted on the other folds only,
    once, and every combination's forest is fitted on their output.  As many
    forests are fitted at a time as fill the cluster, ``parallelism`` at most.
    A combination scores the mean of its fold ROC AUCs (spread: their
    population standard deviation).  Returns the best combination refitted
    on all rows and (params, mean_auc, std_auc, rank).
    """
    train = train.persist()
    categorical, numeric, indexer, classes = _roles(train, label, keys)
    tasks = _forest_tasks(train)
    data = stratified_folds(_labelled(train, label, classes, numeric, categorical),
                            keys, "label_index", folds, seed)
    data = _dealt(data, keys, tasks).select(
        "label_index", "fold", *numeric, *[f"{c}{LEVEL}" for c in categorical]).cache()
    forest = forest_stage(seed)
    options = {k: v for k, v in grid.get("forest", {}).items() if forest.hasParam(k)}
    combos = [dict(zip(options, vals)) for vals in itertools.product(*options.values())] or [{}]
    evaluator = BinaryClassificationEvaluator(labelCol="label_index", metricName="areaUnderROC",
                                              rawPredictionCol="probability", numBins=0)
    # Levels come from all rows, so indicators are the same in every fold.
    stages = preparation_stages(indexer, numeric)
    shared, stages = (stages[:2], stages[2:]) if indexer else ([], stages)
    encoded = Pipeline(stages=shared).fit(data).transform(data).select(
        "label_index", "fold", *numeric, *[f"{c}{INDICATORS}" for c in categorical])
    preparation = Pipeline(stages=stages)

    def fold_aucs(fold: int) -> list[float]:
        held_out = F.col("fold") == fold
        ready = (preparation.fit(encoded.where(~held_out)).transform(encoded)
                 .select("selected", "label_index", "fold").cache())
        ready.count()

        def auc(combo: dict) -> float:
            model = without_summary(forest_stage(seed, params=combo).fit(ready.where(~held_out)))
            return evaluator.evaluate(model.transform(ready.where(held_out)))

        try:
            return list(fits.map(auc, combos))
        finally:
            ready.unpersist()

    at_once = _forests_at_once(train.sparkSession.sparkContext.defaultParallelism, tasks, parallelism)
    # The prepared rows of a fold are held only while its forests are fitted.
    with (ThreadPoolExecutor(at_once) as fits,
          ThreadPoolExecutor(min(at_once, folds)) as preparations):
        aucs = np.array(list(preparations.map(fold_aucs, range(folds))))
    mean_auc, std_auc = aucs.mean(axis=0), aucs.std(axis=0)
    order = sorted(range(len(combos)), key=lambda i: (-mean_auc[i], i))
    ranks = {i: r + 1 for r, i in enumerate(order)}
    rows = [(json.dumps({f"forest.{k}": v for k, v in combos[i].items()}, sort_keys=True),
             float(mean_auc[i]), float(std_auc[i]), ranks[i])
            for i in range(len(combos))]
    metrics = train.sparkSession.createDataFrame(
        rows, "params STRING, mean_auc DOUBLE, std_auc DOUBLE, rank INT")
    best = build_pipeline(indexer, numeric, seed, forest_params=combos[order[0]]).fit(data)
    data.unpersist()
    train.unpersist()
    return _wrap(best, classes, label, categorical, numeric), metrics
