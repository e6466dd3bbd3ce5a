"""Column profiles: distinct non-null values per column, and categorical inference."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.session import run_folder

# Names that look like letter-grade indicators are never categorical by the two-value rule.
GRADE_SUFFIX = re.compile(r"_[ABCDF]$")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, n_distinct, n_rows, n_columns): exact distinct non-null values per column.

    Values are compared as their text (case and blanks matter).  The table
    is unpivoted to (column, value), reduced per (column, value) with a
    map-side combine, then counted per column.
    """
    cols = list(columns or df.columns)
    if not cols:
        raise ValueError("no columns to profile")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols])).alias("p")).select("p.*")
    distinct = (pairs.where(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name STRING")
    rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return (names.join(distinct, "column_name", "left").crossJoin(F.broadcast(rows))
            .select("column_name",
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                    F.col("n_rows").cast("bigint"),
                    F.lit(len(cols)).cast("int").alias("n_columns")))


def infer_categoricals(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, is_categorical, n_distinct) for each column.

    Categorical: a string column, or exactly two distinct non-null values
    with a name not ending in '_' and one of A, B, C, D, F.
    """
    cols = list(columns or df.columns)
    profile = column_profile(df, cols)
    text = [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]
    grades = [c for c in cols if GRADE_SUFFIX.search(c)]
    is_text = F.col("column_name").isin(text) if text else F.lit(False)
    is_grade = F.col("column_name").isin(grades) if grades else F.lit(False)
    return profile.select(
        "column_name",
        (is_text | ((F.col("n_distinct") == 2) & ~is_grade)).alias("is_categorical"),
        "n_distinct")


def two_valued(df: DataFrame, columns: Sequence[str]) -> dict[str, bool]:
    """Whether each orderable column holds exactly two distinct non-null values.

    Decided by two plain aggregations instead of a distinct count: the
    minimum and maximum, then the number of values strictly between them.
    Two values exist exactly when min < max and nothing lies between.  No
    value is shuffled, so the cost is one scan per pass however many
    distinct values the columns hold.
    """
    cols = list(columns)
    if not cols:
        return {}
    bounds = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
    candidates = [(i, c) for i, c in enumerate(cols)
                  if bounds[f"lo_{i}"] is not None and bounds[f"lo_{i}"] != bounds[f"hi_{i}"]]
    result = {c: False for c in cols}
    if not candidates:
        return result
    between = df.agg(*[F.count_if((F.col(c) > F.lit(bounds[f"lo_{i}"]))
                                  & (F.col(c) < F.lit(bounds[f"hi_{i}"]))).alias(f"n_{i}")
                       for i, c in candidates]).first()
    for i, c in candidates:
        result[c] = between[f"n_{i}"] == 0
    return result


def categorical_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The columns :func:`infer_categoricals` marks categorical, without counting distincts."""
    cols = list(columns)
    text = [c for c in cols if isinstance(df.schema[c].dataType, T.StringType)]
    ordered = [c for c in cols if c not in text and not GRADE_SUFFIX.search(c)
               and isinstance(df.schema[c].dataType, (T.NumericType, T.BooleanType,
                                                      T.DateType, T.TimestampType,
                                                      T.TimestampNTZType))]
    pairs = two_valued(df, ordered)
    return [c for c in cols if c in text or pairs.get(c, False)]


def category_levels(df: DataFrame, columns: Sequence[str], missing: str = "nan") -> DataFrame:
    """(column_name, level, code): distinct non-null levels plus ``missing``, coded by sorted text.

    Codes are 0-based positions in ascending code-point order.  The levels are sorted over all tasks
    and written with their places; what each task holds of each column is then counted, and these few
    counts turn places into codes.  So no task holds all levels of a column, however many it has.
    """
    spark = df.sparkSession
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
        for c in columns])).alias("p")).select("p.*").where(F.col("level").isNotNull())
    absent = spark.createDataFrame([(c, missing) for c in columns], "column_name STRING, level STRING")
    path = f"{run_folder(spark, 'levels')}/sorted"
    # The id numbers the rows of each task in order; its upper bits are the task.
    (pairs.union(absent).distinct().repartitionByRange("column_name", "level")
     .sortWithinPartitions("column_name", "level")
     .select("column_name", "level", F.monotonically_increasing_id().alias("place")).write.parquet(path))
    ordered = spark.read.parquet(path).withColumn("task", F.shiftright("place", 33))
    before = (Window.partitionBy("column_name").orderBy("task")
              .rowsBetween(Window.unboundedPreceding, -1))
    shifts = (ordered.groupBy("column_name", "task")
              .agg(F.count("*").alias("n"), F.min("place").alias("first"))
              .select("column_name", "task", (F.coalesce(F.sum("n").over(before), F.lit(0))
                                              - F.col("first")).alias("shift")))
    return ordered.join(shifts, ["column_name", "task"]).select(
        "column_name", "level", (F.col("place") + F.col("shift")).cast("int").alias("code"))
