"""Storage round trips: CSV datasets, snapshot stores, catalog tables and bulk loads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from churnlens.session import run_folder
from churnlens.sources.catalog import append_table, bulk_load_csv, replace_table, run_sql
from churnlens.sources.csv_io import append_csv_dataset, read_csv_dataset, write_csv_dataset
from churnlens.sources.snapshots import read_snapshots, write_snapshots

# Text values made up for the test: blanks, separators, quotes, line breaks, non-ASCII.
ODD = [(1, "  padded  ", 'a,b "q"\nline', dt.datetime(2017, 1, 2, 3, 4, 5, 123456)),
       (2, "", None, None),
       (3, None, "ünïcødé ✓", dt.datetime(2017, 1, 2, 3, 4, 5))]
SCHEMA = "id BIGINT, s STRING, t STRING, ts TIMESTAMP_NTZ"


def test_csv_round_trip_and_rewrite(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    root = run_folder(spark, "csv-test")
    write_csv_dataset(df, root, "p", "odd")
    write_csv_dataset(df, root, "p", "odd")
    back = read_csv_dataset(spark, root, "p", "odd", schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_csv_dataset(spark, root, "p", "odd", columns=["ts", "id"])
    assert inferred.columns == ["ts", "id"] and dict(inferred.dtypes)["id"] == "bigint"


def test_csv_append_aligns_by_name(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    root = run_folder(spark, "csv-append-test")
    append_csv_dataset(df.where("id = 1"), root, "p", "odd")
    rest = df.where("id <> 1")
    append_csv_dataset(rest.select(*reversed(rest.columns)), root, "p", "odd")
    back = read_csv_dataset(spark, root, "p", "odd", schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    with pytest.raises(ValueError):
        append_csv_dataset(df.withColumn("extra", F.lit(1)), root, "p", "odd")


def test_snapshot_store_replaces_only_written_dates(spark):
    loc = run_folder(spark, "snap-test") + "/s"
    d1, d2 = dt.date(2018, 1, 7), dt.date(2018, 1, 14)
    write_snapshots(spark.createDataFrame([(d1, 1), (d1, 2), (d2, 3)], "input_date DATE, k INT"), loc)
    write_snapshots(spark.createDataFrame([(d2, 4)], "input_date DATE, k INT"), loc)
    got = sorted((r.input_date, r.k) for r in read_snapshots(spark, loc, [d1, d2]).collect())
    assert got == [(d1, 1), (d1, 2), (d2, 4)]
    with pytest.raises(Exception):
        read_snapshots(spark, loc, [dt.date(2018, 1, 21)]).collect()


def test_replace_table_keeps_old_rows_when_load_fails(spark):
    root = run_folder(spark, "replace-test")
    old = spark.createDataFrame([(1, "a")], "id BIGINT, v STRING")
    replace_table(old, "replace_probe", root)
    bad = spark.createDataFrame([(1, "x")], "id BIGINT, v STRING").select(
        "id", F.raise_error(F.lit("load failed")).cast("string").alias("v"))
    with pytest.raises(Exception):
        replace_table(bad, "replace_probe", root)
    assert [tuple(r) for r in spark.table("analytics.replace_probe").collect()] == [(1, "a")]
    replace_table(spark.createDataFrame([(2, "b"), (3, "c")], "id BIGINT, v STRING"),
                  "replace_probe", root)
    assert sorted(r.id for r in spark.table("analytics.replace_probe").collect()) == [2, 3]


def test_replaced_tables_change_columns_and_take_more_rows(spark):
    root = run_folder(spark, "replace-test")
    name = "analytics.columns_probe"
    append_table(spark.createDataFrame([(1, "a")], "id BIGINT, v STRING"), name, root)
    for turn in range(3):
        before = spark.table(name)
        replace_table(spark.createDataFrame([(turn, 0.5)], "w INT, x DOUBLE"), name, root)
        assert before.count() == (1 if turn == 0 else 2)  # a reader that has looked up the old rows
        append_table(spark.createDataFrame([(9, 0.1)], "w INT, x DOUBLE"), name, root)
        assert sorted(tuple(r) for r in spark.table(name).collect()) == [(turn, 0.5), (9, 0.1)]
    holders = [t.name for t in spark.catalog.listTables("analytics") if t.name.startswith("columns_probe__")]
    assert len(holders) == 2


def test_append_table_and_parameterised_sql(spark):
    root = run_folder(spark, "append-test")
    df = spark.createDataFrame([(1, dt.date(2018, 1, 1)), (2, dt.date(2018, 2, 1))], "id BIGINT, d DATE")
    append_table(df.where("id = 1"), "analytics.append_probe", root)
    append_table(df.where("id = 2"), "analytics.append_probe", root)
    out = run_sql(spark, "SELECT count(*) AS n FROM analytics.append_probe WHERE d <= :end_date",
                  {"end_date": dt.date(2018, 1, 15)})
    assert out.first().n == 1
    assert spark.table("analytics.append_probe").count() == 2


def test_bulk_load_csv(spark):
    root = run_folder(spark, "bulk-test")
    path = os.path.join(root.replace("file:", ""), "in.csv")
    # CSV text made up for the test: blanks, short rows, both timestamp styles, quoted commas.
    text = ("id,who,at,issue,box\n"
            "1,10,2018-01-02 03:04:05,late,7\n"
            "2,11,2018-01-02T03:04:05.250000,\"late, very\",\n"
            "3,12,2018-01-03 00:00:00,   \n"
            "4,13,2018-01-03 00:00:00,  padded \n")
    with open(path, "w") as f:
        f.write(text)
    schema = "id BIGINT, who BIGINT, at TIMESTAMP_NTZ, issue STRING, box BIGINT"
    rows = {r.id: r for r in bulk_load_csv(spark, path, "analytics.bulk_probe", schema, root).collect()}
    assert rows[1].at == dt.datetime(2018, 1, 2, 3, 4, 5) and rows[1].box == 7
    assert rows[2].at == dt.datetime(2018, 1, 2, 3, 4, 5, 250000) and rows[2].issue == "late, very"
    assert rows[2].box is None and rows[3].issue is None and rows[3].box is None
    assert rows[4].issue == "  padded "
    with open(path, "a") as f:
        f.write("five,14,2018-01-03 00:00:00,late,8\n")
    with pytest.raises(Exception):
        bulk_load_csv(spark, path, "analytics.bulk_probe", schema, root)
    assert spark.table("analytics.bulk_probe").count() == 4
