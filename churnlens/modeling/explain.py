"""Local explanations of many scored rows at once (LIME: Ribeiro, Singh and Guestrin, 2016).

For every row to explain, ``n_samples`` perturbed copies are generated: numeric features are drawn from
a normal with the training mean and standard deviation, categorical features from the training level
shares.  The copies are scored by the fitted pipeline, weighted by an exponential kernel of their
distance to the row, and a weighted ridge regression per row gives each feature's local weight.  A row's
copies stay in its task and are summed up there as they come, so nothing is shuffled.  Random draws are
seeded by (seed, key), so explanations do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.ml.functions import vector_to_array

from churnlens.modeling.forest import FittedChurnModel, prepared
from churnlens.session import ship_package

# Values of perturbed copies that are drawn at once; bounds the memory of a task.
VALUES_AT_ONCE = 200_000


def _on_first_copies(values: pd.Series, n_copies: int) -> np.ndarray:
    """Each row's value on the first of its copies, and nothing on the others."""
    out = np.full(len(values) * n_copies, None, object)
    for i, value in enumerate(values):
        out[i * n_copies] = value
    return out


def _ridge_weights(moments: np.ndarray, alpha: float = 1.0) -> np.ndarray:
    """Slopes of the weighted ridge regression, from the weighted sums of products of (1, x, y)."""
    total, means = moments[0, 0], moments[0, 1:] / moments[0, 0]
    centred = moments[1:, 1:] - total * np.outer(means, means)
    return np.linalg.solve(centred[:-1, :-1] + alpha * np.eye(len(means) - 1), centred[:-1, -1])


def _quartile_condition(c: str, value: Column, quartiles: Sequence[float] | None) -> Column:
    """Between which training quartiles a numeric value lies."""
    text = F.when(value.isNull(), f"{c} = nan")
    if quartiles is None:
        return text.otherwise(F.concat(F.lit(f"{c} = "), value.cast("string")))
    below = ""
    for q in quartiles:
        text = text.when(value <= q, f"{below}{c} <= {q:.6g}")
        below = f"{q:.6g} < "
    return text.otherwise(f"{c} > {quartiles[-1]:.6g}")


def _level_shares(train: DataFrame, column: str, known: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The levels of a column that the model knows, null included, and their cumulative shares.

    The model itself holds as many levels.
    """
    wanted = {None, *known}
    counts = [(r["v"], r["count"]) for r in train.groupBy(F.col(column).cast("string").alias("v")).count()
              .collect() if r["v"] in wanted] or [(None, 1)]
    counts.sort(key=lambda pair: (pair[0] is None, pair[0] or ""))
    levels = np.empty(len(counts), object)
    levels[:] = [level for level, _ in counts]
    edges = np.cumsum([n for _, n in counts], dtype=float)
    return levels, edges / edges[-1]


def explain_rows(model: FittedChurnModel, train: DataFrame, rows: DataFrame,
                 keys: Sequence[str] = ("internal_user_id", "input_date"), n_features: int = 5,
                 n_samples: int = 500, kernel_width: float | None = None,
                 seed: int = 1100) -> DataFrame:
    """Top ``n_features`` local weights per row: (keys, rank, feature, condition, weight).

    The condition says which level the row has or, for a number, between which quartiles of the
    training rows it lies.  Repeated rows are explained each.
    """
    if n_samples < 1:
        raise ValueError("n_samples must be at least 1")
    keys = list(keys)
    numeric, categorical = list(model.numeric), list(model.categorical)
    features = numeric + categorical
    stats = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in numeric],
                      *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in numeric],
                      *[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75])
                        .alias(f"q_{c}") for c in numeric]).first()
    means = np.array([stats[f"m_{c}"] or 0.0 for c in numeric])
    stds = np.array([stats[f"s_{c}"] or 1.0 for c in numeric])
    shares = [_level_shares(train, c, model.levels[c]) for c in categorical]
    width = kernel_width or 0.75 * math.sqrt(len(features))

    # Few rows give many copies, so the rows are spread over all tasks first.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    conditions = F.array(
        *[_quartile_condition(c, F.col(c).cast("double"), stats[f"q_{c}"]) for c in numeric],
        *[F.concat(F.lit(f"{c} = "), F.coalesce(F.col(c).cast("string"), F.lit("nan")))
          for c in categorical])
    base = rows.repartition(tasks, *keys).select(
        F.monotonically_increasing_id().alias("_row"), F.xxhash64(F.lit(seed), *keys).alias("_seed"),
        *keys, conditions.alias("_conditions"), *[F.col(c).cast("double").alias(c) for c in numeric],
        *[F.col(c).cast("string").alias(c) for c in categorical])
    ship_package(rows.sparkSession)

    def perturbed(some: pd.DataFrame) -> pd.DataFrame:
        """Each row and its copies, with their distances from it as kernel weights."""
        draws = [np.random.default_rng(seed % 2 ** 64) for seed in some["_seed"].tolist()]
        z = np.stack([d.standard_normal((n_samples, len(features))) for d in draws])
        own = some[numeric].to_numpy(float)
        values = means + stds * z[:, :, :len(numeric)]
        values[:, 0], z[:, 0, :len(numeric)] = own, np.nan_to_num((own - means) / stds)
        columns = {c: some[c].repeat(n_samples).to_numpy() for c in ("_row", *keys)}
        columns["_conditions"] = _on_first_copies(some["_conditions"], n_samples)
        columns |= {c: values[:, :, k].ravel() for k, c in enumerate(numeric)}
        for k, (c, (levels, edges)) in enumerate(zip(categorical, shares), len(numeric)):
            own_levels = np.array([None if pd.isna(v) else v for v in some[c]] + [None], object)[:-1, None]
            # The level whose share of the training rows holds the draw, by binary search.
            at = np.stack([d.random(n_samples) for d in draws])
            chosen = levels[np.searchsorted(edges[:-1], at, side="right")]
            chosen[:, :1] = own_levels
            columns[c], z[:, :, k] = chosen.ravel(), chosen == own_levels
        apart = z - np.concatenate([z[:, 0, :len(numeric)], np.ones((len(some), len(categorical)))], axis=1)[:, None]
        columns["_kernel"] = np.sqrt(np.exp(-(apart ** 2).sum(axis=2) / width ** 2)).ravel()
        columns["_z"] = list(z.reshape(-1, len(features)))
        return pd.DataFrame(columns)

    def perturb(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        together = max(1, VALUES_AT_ONCE // (n_samples * (len(features) + 1)))
        for batch in batches:
            for start in range(0, len(batch), together):
                yield perturbed(batch.iloc[start:start + together])

    copies = base.mapInPandas(perturb, T.StructType(
        [T.StructField(f.name, f.dataType) for f in base.schema.fields if f.name != "_seed"]
        + [T.StructField("_kernel", T.DoubleType()), T.StructField("_z", T.ArrayType(T.DoubleType()))]))
    positive = len(model.classes) - 1
    scored = model.pipeline.transform(prepared(copies, numeric, categorical))
    payload = scored.select("_row", *keys, "_conditions", "_kernel", "_z",
                            vector_to_array("probability")[positive].alias("_target"))
    key_schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_schema}, rank INT, feature STRING, condition STRING, weight DOUBLE"

    def explained(row: dict, moments: np.ndarray) -> pd.DataFrame:
        weights = _ridge_weights(moments)
        order = sorted(range(len(features)), key=lambda i: (-abs(weights[i]), features[i]))
        return pd.DataFrame([
            {**{k: row[k] for k in keys}, "rank": rank, "feature": features[i],
             "condition": row["_conditions"][i], "weight": float(weights[i])}
            for rank, i in enumerate(order[:n_features], 1)])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The copies of a row follow each other, perhaps over several batches.
        row, moments = None, None
        for batch in batches:
            if batch.empty:
                continue
            terms = np.column_stack([np.ones(len(batch)), np.stack(batch["_z"]), batch["_target"]])
            weighted = terms * batch["_kernel"].to_numpy(float)[:, None]
            ids = batch["_row"].to_numpy()
            edges = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
            for start, end in zip(edges, edges[1:]):
                if row is None or ids[start] != row["_row"]:
                    if row is not None:
                        yield explained(row, moments)
                    row = {c: batch[c].iloc[start] for c in ("_row", "_conditions", *keys)}
                    moments = 0.0
                moments = moments + weighted[start:end].T @ terms[start:end]
        if row is not None:
            yield explained(row, moments)

    return payload.mapInPandas(fit, schema)
