"""Named CSV datasets: ``{root}/{path}/{name}``, one header line, no row index.

The codec is set so that values survive a round trip unchanged: no blank
trimming, RFC 4180 quote doubling, multi-line fields, microsecond
timestamps, and an unquoted empty field for null versus a quoted ``""`` for
the empty string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.sources.files import path_exists

_TS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": _TS, "timestampNTZFormat": _TS, "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# Reading: only an unquoted empty field is null, so a quoted "" stays an empty string.
READ_OPTIONS = {**WRITE_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "mode": "FAILFAST"}


def dataset_path(root: str, path: str, name: str) -> str:
    parts = [root.rstrip("/")] + [p.strip("/") for p in (path, name) if p]
    return "/".join(parts)


def write_csv_dataset(df: DataFrame, root: str, path: str, name: str) -> str:
    """Replace the dataset ``{root}/{path}/{name}`` with the rows of ``df``; returns its location."""
    location = dataset_path(root, path, name)
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(location)
    return location


def read_csv_dataset(spark: SparkSession, root: str, path: str, name: str,
                     columns: Sequence[str] | None = None,
                     schema: T.StructType | str | None = None) -> DataFrame:
    """Read a headered CSV dataset, inferring types unless ``schema`` is given.

    Inferred whole numbers are widened to bigint; date-times come back as
    timestamps of the session zone.  ``columns`` keeps a subset, in its order.
    """
    reader = spark.read.options(**READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(dataset_path(root, path, name))
    if schema is None:
        df = df.select(*[F.col(f.name).cast("bigint").alias(f.name)
                         if isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType))
                         else F.col(f.name) for f in df.schema.fields])
    if columns is not None:
        df = df.select(*columns)
    return df


def append_csv_dataset(df: DataFrame, root: str, path: str, name: str) -> str:
    """Append rows to a dataset, matching columns to the stored header by name.

    Creates the dataset when it does not exist.  A column missing from the
    new rows is written empty (null); a column the stored header lacks is an
    error, since the existing files could not carry it.
    """
    spark = df.sparkSession
    location = dataset_path(root, path, name)
    if not path_exists(spark, location):
        df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(location)
        return location
    stored = spark.read.options(**READ_OPTIONS).csv(location).columns
    extra = [c for c in df.columns if c not in stored]
    if extra:
        raise ValueError(f"columns not in the stored header of {location}: {extra}")
    aligned = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in stored])
    aligned.write.mode("append").options(**WRITE_OPTIONS).csv(location)
    return location
