"""A store of dated snapshots: one Parquet partition per date.

Writes replace exactly the dates they carry (dynamic partition overwrite):
Spark commits each job's files atomically per partition, so a run that
stops midway leaves every stored date as it was, and rerunning it gives the
same stored rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.files import path_exists

DATE_COLUMN = "input_date"


def _files(spark: SparkSession, path: str) -> set[str]:
    return set(spark.read.parquet(path).inputFiles()) if path_exists(spark, path) else set()


def write_snapshots(df: DataFrame, location: str, date_column: str = DATE_COLUMN,
                    dates: Iterable[dt.date] = ()) -> str:
    """Store ``df`` partitioned by ``date_column``, replacing only the dates present in it.

    Each of ``dates`` that ``df`` has no rows for is stored as an empty snapshot.
    """
    expected = sorted(set(dates))
    places = {d: f"{location.rstrip('/')}/{date_column}={d.isoformat()}" for d in expected}
    before = {d: _files(df.sparkSession, place) for d, place in places.items()}
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_column)
       .parquet(location))
    for date, place in places.items():
        # A date that got no new files has no rows.
        if _files(df.sparkSession, place) == before[date]:
            empty = df.sparkSession.createDataFrame([], df.drop(date_column).schema)
            empty.write.mode("overwrite").parquet(place)
    return location


def read_snapshots(spark: SparkSession, location: str, dates: Iterable,
                   date_column: str = DATE_COLUMN) -> DataFrame:
    """Stack the stored snapshots of ``dates``, tagged with their date.

    Only the chosen partitions are listed and read.  A chosen date with no
    stored snapshot raises an error instead of reading as empty.
    """
    ds = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates})
    if not ds:
        raise ValueError("choose at least one snapshot date")
    paths = [f"{location.rstrip('/')}/{date_column}={d.isoformat()}" for d in ds]
    df = spark.read.option("basePath", location).parquet(*paths)
    return df.withColumn(date_column, F.col(date_column).cast("date"))
