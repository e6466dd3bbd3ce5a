"""Catalog tables: append, atomic replacement, CSV bulk loads and parameterised SQL.

The name of a shared table is a view of another table that holds its rows.  A replacement is written
and checked under a name of its own first; then the view is switched to it, which is a single catalog
update even if the columns change.  Table data always lives under an explicit location inside the
shared folder, never in a machine-local warehouse directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SCHEMA = "analytics"


def qualified(name: str, default_schema: str = DEFAULT_SCHEMA) -> str:
    return name if "." in name else f"{default_schema}.{name}"


def _ensure_schema(spark: SparkSession, table: str, root: str) -> None:
    if "." in table:
        db = table.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root.rstrip('/')}/{db}.db'")


def _table_folder(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table.replace('.', '/')}"


def _holders(spark: SparkSession, table: str) -> dict[str, str]:
    """The tables that hold a shared table's rows now and before its last replacement."""
    if not spark.catalog.tableExists(table) or spark.catalog.getTable(table).tableType != "VIEW":
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
            if r["key"] in ("held_in", "held_before")}


def _hold(df: DataFrame, table: str, root: str) -> str:
    """Write rows in full to a new table beside ``table``, and return its name."""
    _ensure_schema(df.sparkSession, table, root)
    run = uuid.uuid4().hex
    holder = f"{table}__{run}"
    (df.write.mode("errorifexists").format("parquet")
     .option("path", f"{_table_folder(root, table)}/{run}").saveAsTable(holder))
    return holder


def _switch(spark: SparkSession, table: str, holder: str) -> None:
    """Let the shared table show what ``holder`` holds.

    The catalog entry of the last but one holder goes.  The last one stays for readers that have just
    looked up the name, and the files always stay.
    """
    old = _holders(spark, table)
    if not old and spark.catalog.tableExists(table):
        spark.sql(f"DROP TABLE {table}")  # not made by this module; it can't become a view otherwise
    held_before = f", 'held_before' = '{old['held_in']}'" if old else ""
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('held_in' = '{holder}'{held_before}) "
              f"AS SELECT * FROM {holder}")
    if "held_before" in old:
        spark.sql(f"DROP TABLE IF EXISTS {old['held_before']}")


def append_table(df: DataFrame, table: str, root: str) -> str:
    """Append rows to ``table``, creating it (stored under ``root``) on first use."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        holder = _holders(spark, table).get("held_in", table)
        df.write.mode("append").format("parquet").saveAsTable(holder)
    else:
        _switch(spark, table, _hold(df, table, root))
    return table


def replace_table(df: DataFrame, table: str, root: str) -> str:
    """Replace the contents of ``table`` so that readers never see it missing or half loaded.

    If writing the new rows fails, the table still holds its previous ones.  The columns may change.
    """
    table = qualified(table)
    _switch(df.sparkSession, table, _hold(df, table, root))
    return table


def bulk_load_csv(spark: SparkSession, csv_path: str, table: str, schema: T.StructType | str,
                  root: str) -> DataFrame:
    """Create ``table`` with ``schema`` from a headered CSV file and refresh its statistics.

    Every field is read as text first: a field that is empty or only blanks
    becomes null, other text is kept as is (padding included), missing
    trailing fields are null, and timestamps are accepted with a space or a
    'T' separator and optional fractions.  Values that do not parse fail the
    load rather than turning into nulls silently.  A failed load leaves the
    previous table as it was.
    """
    target = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    text = (spark.read.option("header", "true").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("multiLine", "true").option("mode", "PERMISSIVE")
            .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in target.fields]))
            .csv(csv_path))
    cols = []
    for f in target.fields:
        raw = F.when(F.trim(F.col(f.name)) != "", F.col(f.name))
        cols.append(raw.alias(f.name) if isinstance(f.dataType, T.StringType)
                    else raw.cast(f.dataType).alias(f.name))
    holder = _hold(text.select(*cols), table, root)
    spark.sql(f"ANALYZE TABLE {holder} COMPUTE STATISTICS")
    _switch(spark, table, holder)
    return spark.table(table)


def run_sql(spark: SparkSession, sql: str, params: Mapping[str, object] | None = None,
            views: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL text with named parameters (``:end_date``) over the given tables.

    ``views`` are registered as temporary views under their names first.
    Parameters are bound by Spark, never pasted into the text.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params or {}))
