"""Spark ML stages: indicator encoding that keeps every level, mean imputation, variance filter."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import (
    OneHotEncoder, StringIndexerModel, VarianceThresholdSelector, VectorAssembler)
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_LEVEL = "nan"
# Suffix of a column that holds marked levels.
LEVEL = "__level"


def quoted(column: str) -> str:
    """The column's name as it stands in SQL text."""
    return "`" + column.replace("`", "``") + "`"


def marked_level(column: str) -> F.Column:
    """A category's text with a sign before it, and another sign for null, so that neither can be
    taken for the other."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def unmarked_level(marked: str) -> str | None:
    return marked[1:] if marked.startswith("=") else None


def indicator_name(column: str, level: str | None) -> str:
    """``{column}_{level}``, and ``{column}_nan`` for null; the text ``nan`` itself gets quotes."""
    if level is None:
        return f"{column}_{MISSING_LEVEL}"
    return f'{column}_"{level}"' if level == MISSING_LEVEL else f"{column}_{level}"


class _DummyParams(HasInputCols, HasOutputCol):
    levels = Param(Params._dummy(), "levels",
                   "JSON object: column -> list of levels seen at fit time",
                   typeConverter=TypeConverters.toString)
    dropInput = Param(Params._dummy(), "dropInput", "drop the encoded columns",
                      typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(levels="{}", dropInput=True, outputCol="")


class DummyEncoder(Estimator, _DummyParams, DefaultParamsReadable, DefaultParamsWritable):
    """0/1 indicators of every level seen at fit, and of null.

    Every level is kept (none is dropped as a baseline).  A level not seen at fit gives all zeros.
    Levels are compared as exact text.  Each indicator is a column of its own (see
    :func:`indicator_name`), or, with ``outputCol``, a place in one sparse vector, which suits columns
    of very many levels; ``output_columns`` of the model names them in order.
    """

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, dropInput: bool = True,
                 outputCol: str = ""):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "DummyEncoderModel":
        cols = self.getInputCols()
        levels: dict[str, list[str]] = {c: [] for c in cols}
        if cols:
            # A model holds all its levels.
            for r in df.select(F.explode(F.array(*[
                    F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols
                    ])).alias("p")).select("p.*").where(F.col("v").isNotNull()).distinct().collect():
                levels[r["c"]].append(r["v"])
        model = DummyEncoderModel(inputCols=cols, dropInput=self.getOrDefault(self.dropInput),
                                  levels=json.dumps({c: sorted(v) for c, v in levels.items()}),
                                  outputCol=self.getOutputCol())
        return self._copyValues(model)


class DummyEncoderModel(Model, _DummyParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, levels: str = "{}",
                 dropInput: bool = True, outputCol: str = ""):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**kwargs)

    def level_map(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault(self.levels))

    def output_columns(self) -> list[str]:
        return [indicator_name(c, v) for c, levels in self.level_map().items() for v in [*levels, None]]

    def _transform(self, df: DataFrame) -> DataFrame:
        levels = self.level_map()
        kept = [c for c in df.columns if not (self.getOrDefault(self.dropInput) and c in levels)]
        if self.getOutputCol():
            return self._with_vector(df, levels).select(*kept, self.getOutputCol())
        return df.select(*kept, *[
            F.when(F.col(c).cast("string").eqNullSafe(F.lit(v)), 1).otherwise(0).alias(indicator_name(c, v))
            for c, values in levels.items() for v in [*values, None]])

    def _with_vector(self, df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
        texts, places, vectors = ([f"{c}{suffix}" for c in levels] for suffix in (LEVEL, "__place", "__vector"))
        numbered = StringIndexerModel.from_arrays_of_labels(
            [[*(f"={v}" for v in values), "-"] for values in levels.values()], inputCols=texts,
            outputCols=places, handleInvalid="keep")
        rows = numbered.transform(df.withColumns(dict(zip(texts, map(marked_level, levels)))))
        # The numbers of levels come with the columns, so this fit reads no rows.
        rows = OneHotEncoder(inputCols=places, outputCols=vectors).fit(rows).transform(rows)
        return VectorAssembler(inputCols=vectors, outputCol=self.getOutputCol()).transform(rows)


class _ImputerParams(HasInputCols):
    suffix = Param(Params._dummy(), "suffix", "appended to each output column name",
                   typeConverter=TypeConverters.toString)
    surrogates = Param(Params._dummy(), "surrogates", "JSON object: column -> fitted mean",
                       typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(suffix="", surrogates="{}")


class MeanImputer(Estimator, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fill nulls and NaNs with the exact mean of the non-null training values.

    A column with no value in the fitting rows is filled with 0, a constant
    that the variance filter then removes, so such a column is dropped from
    the model as if it were absent.
    """

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, suffix: str = ""):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MeanImputerModel":
        cols = self.getInputCols()
        # One text for each column: a wide table would take thousands of calls to build it from parts.
        known = df.selectExpr(*[f"nanvl(double({quoted(c)}), null) AS {quoted(c)}" for c in cols])
        means = fitted_means(known, cols)
        model = MeanImputerModel(inputCols=cols, suffix=self.getOrDefault(self.suffix),
                                 surrogates=json.dumps({c: (m if m is not None else 0.0)
                                                        for c, m in means.items()}))
        return self._copyValues(model)


class MeanImputerModel(Model, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, suffix: str = "",
                 surrogates: str = "{}"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        means = json.loads(self.getOrDefault(self.surrogates))
        suffix = self.getOrDefault(self.suffix)
        return df.withColumns({
            f"{c}{suffix}": F.expr(f"coalesce(nanvl(double({quoted(c)}), null), double('{float(m)!r}'))")
            for c, m in means.items()})


def mean_imputer(columns: Sequence[str], suffix: str = "") -> MeanImputer:
    """Imputer filling nulls with the mean of the non-null training values."""
    return MeanImputer(inputCols=list(columns), suffix=suffix)


def fitted_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact means of non-null values (one aggregation; None for all-null columns)."""
    if not columns:
        return {}
    row = df.agg(*[F.expr(f"avg(double({quoted(c)})) AS {quoted(c)}") for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_missing(train: DataFrame, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double, fill nulls with training means, drop all-missing columns."""
    means = fitted_means(train, columns)
    kept = [c for c in columns if means[c] is not None]
    dropped = [c for c in columns if means[c] is None]
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(means[c])) for c in kept}
    return rows.withColumns(filled).drop(*dropped)


def population_variances(df: DataFrame, columns: Sequence[str],
                         threshold: float = 0.0) -> DataFrame:
    """(column_name, variance, kept): population variance per column; kept when above threshold."""
    row = df.agg(*[F.var_pop(F.col(c).cast("double")).alias(c) for c in columns]).first()
    spark = df.sparkSession
    data = [(c, row[c], row[c] is not None and row[c] > threshold) for c in columns]
    return spark.createDataFrame(data, "column_name STRING, variance DOUBLE, kept BOOLEAN")


def variance_selector(threshold: float, n_rows: int | None = None, features: str = "features",
                      output: str = "selected") -> VarianceThresholdSelector:
    """Spark's selector keeps sample variance > threshold; rescale a population threshold.

    A population-variance threshold t equals a sample-variance threshold
    t * n / (n - 1); at 0 both keep exactly the non-constant columns.
    """
    t = threshold if not threshold or not n_rows or n_rows < 2 else threshold * n_rows / (n_rows - 1)
    return VarianceThresholdSelector(varianceThreshold=t, featuresCol=features, outputCol=output)
