"""Model registry, saved models by algorithm id, and the prediction tables.

An id is one more than the largest stored one, or the next that no other writer has claimed.  Claims and
the models of registered ids have a fixed home in the shared folder, so an id alone finds its model.
Prediction tables are append-only.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import round_half_even
from churnlens.modeling.forest import FittedChurnModel, score_classes
from churnlens.modeling.matrix import FEATURE_KEYS, ModelSpec
from churnlens.session import checkpoint_root
from churnlens.sources.catalog import append_table
from churnlens.sources.files import create_new

REGISTRY_TABLE = "analytics.algorithm"
PREDICTIONS_TABLE = "analytics.predictions"
CURRENT_TABLE = "analytics.current_predictions"
GRID_TABLE = "analytics.grid_metrics"
# Columns of the current predictions table.
CURRENT_SCHEMA = ("internal_user_id BIGINT, input_date DATE, predicted_true DOUBLE, "
                  "algorithm_id BIGINT, score DOUBLE")


def used_features(spec: ModelSpec, tables: Mapping[str, DataFrame],
                  keys: Sequence[str] = FEATURE_KEYS) -> list[str]:
    """Sorted feature columns a spec uses: table columns minus keys minus that table's drops."""
    used = set()
    for name, drops in spec.features.items():
        used.update(c for c in tables[name].columns if c not in keys and c not in set(drops))
    return sorted(used)


def home(spark: SparkSession) -> str:
    """The folder of claimed ids and registered models, the same for all sessions of a cluster."""
    return f"{checkpoint_root(spark)}/churnlens/registry"


def claim_id(spark: SparkSession, registry: str, last: int) -> int:
    """The first id above ``last`` that nobody has claimed; it is this writer's alone.

    An id stays claimed if its writer fails before it appends its row.
    """
    return next(i for i in itertools.count(last + 1)
                if create_new(spark, f"{home(spark)}/claims/{registry}/{i}"))


def register_model(spec: ModelSpec, tables: Mapping[str, DataFrame], root: str,
                   registry: str = REGISTRY_TABLE) -> tuple[int, DataFrame]:
    """Append the spec to the registry and return (new id, the appended row)."""
    spark = next(iter(tables.values())).sparkSession
    last = 0
    if spark.catalog.tableExists(registry):
        last = spark.table(registry).agg(F.max("id")).first()[0] or 0
    new_id = claim_id(spark, registry, int(last))
    details = json.dumps({"features": used_features(spec, tables)})
    row = spark.createDataFrame(
        [(new_id, spec.algorithm_name, spec.to_json(), details)],
        "id BIGINT, algorithm_name STRING, algorithm_description STRING, algorithm_details STRING")
    append_table(row, registry, root)
    return new_id, row


def model_path(root: str, algorithm_id: int | str) -> str:
    return f"{root.rstrip('/')}/models/{algorithm_id}"


def save_model(model: FittedChurnModel, root: str, algorithm_id: int | str) -> str:
    """Store the fitted pipeline and its class labels under the algorithm id, or a name."""
    path = model_path(root, algorithm_id)
    spark = SparkSession.builder.getOrCreate()
    model.pipeline.write().session(spark).overwrite().save(f"{path}/pipeline")
    (spark.createDataFrame([(model.metadata(),)], "value STRING")
     .write.mode("overwrite").text(f"{path}/labels"))
    return path


def load_model(spark: SparkSession, root: str, algorithm_id: int | str) -> FittedChurnModel:
    """Reload the model stored under ``algorithm_id``; an unknown id raises an error."""
    path = model_path(root, algorithm_id)
    meta = json.loads(spark.read.text(f"{path}/labels").first()[0])
    pipeline = PipelineModel.load(f"{path}/pipeline")
    return FittedChurnModel(pipeline, meta["classes"], meta["label"], meta["features"],
                            meta["categorical"], meta["numeric"])


def registered_model(spark: SparkSession, algorithm_id: int) -> FittedChurnModel:
    """The saved model of a registered id, whichever session fitted it."""
    return load_model(spark, home(spark), algorithm_id)


def log_predictions(scored: DataFrame, algorithm_id: int, root: str,
                    table: str = PREDICTIONS_TABLE) -> DataFrame:
    """Append scored rows (with their ``set``) tagged with the algorithm id; return them."""
    rows = scored.withColumn("algorithm_id", F.lit(algorithm_id).cast("bigint"))
    append_table(rows, table, root)
    spark = scored.sparkSession
    return spark.table(table).where(F.col("algorithm_id") == algorithm_id)


def current_predictions(spark: SparkSession, table: str = CURRENT_TABLE) -> DataFrame:
    """The current predictions table, or an empty one with its columns."""
    if spark.catalog.tableExists(table):
        return spark.table(table)
    return spark.createDataFrame([], CURRENT_SCHEMA)


def score_incremental(model: FittedChurnModel, matrix: DataFrame, algorithm_id: int, root: str,
                      table: str = CURRENT_TABLE,
                      keys: Sequence[str] = ("internal_user_id", "input_date")) -> DataFrame:
    """Score the not-yet-scored rows of ``matrix`` and append them with a rounded score.

    score = round(100 * (p - (1 - p))) / 100 with halves to even, p the
    probability of the positive class.  Nothing is written when nothing is new.
    """
    positive = f"predicted_{str(model.classes[-1]).lower()}"
    scored = score_classes(model, matrix, keys).select(
        *keys, F.col(positive).alias("predicted_true"),
        F.lit(algorithm_id).cast("bigint").alias("algorithm_id"))
    scored = scored.withColumn(
        "score", round_half_even(F.col("predicted_true") - (1 - F.col("predicted_true")), 2))
    spark = matrix.sparkSession
    empty = spark.createDataFrame([], scored.schema)
    if matrix.isEmpty():
        return empty
    path = f"{root.rstrip('/')}/staging/{algorithm_id}/{uuid.uuid4().hex}"
    scored.write.parquet(path)
    appended = spark.read.parquet(path)
    append_table(appended, table, root)
    return appended
