"""Round trips of source tables through named CSV datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.session import run_folder
from churnlens.sources.csv_io import read_csv_dataset, write_csv_dataset
from churnlens.sources.tables import SourceTables

EXPORT_PATH = "exports"


def run_write_csv_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Write members as the CSV dataset ``exports/members`` and read it back with its schema."""
    members = SourceTables(spark, root).members
    folder = run_folder(spark, "write_csv_dataset")
    write_csv_dataset(members, folder, EXPORT_PATH, "members")
    return read_csv_dataset(spark, folder, EXPORT_PATH, "members", schema=members.schema)


def run_read_csv_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Read back three columns of the members CSV dataset with inferred types."""
    members = SourceTables(spark, root).members
    folder = run_folder(spark, "read_csv_dataset")
    write_csv_dataset(members, folder, EXPORT_PATH, "members")
    return read_csv_dataset(spark, folder, EXPORT_PATH, "members",
                            columns=["internal_user_id", "email", "source_created_at"])


WRITE_CSV_DATASET_SQL = "SELECT * FROM members"
READ_CSV_DATASET_SQL = "SELECT internal_user_id, email, source_created_at FROM members"
