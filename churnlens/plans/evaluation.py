"""Evaluation tables for scored rows: confusion matrix, top-k flags, precision/recall, ROC AUC.

All measures are computed from per-distinct-score summaries with exact
cumulative counts (:mod:`churnlens.operators.ranking`), so no step sorts
the whole scored table in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators.asof import Calendar
from churnlens.operators.ranking import cuts_below, score_summary, totals_above
from churnlens.plans.cohorts import churn_labels
from churnlens.plans.features.boxes import tenure_features
from churnlens.plans.calendar import WEEKLY_CUTOFFS_SQL
from churnlens.sources.tables import SourceTables

USER = "internal_user_id"
# Input dates of the recency-scored evaluation rows.
EVALUATION_DATES = Calendar([dt.date(2017, 12, 31), dt.date(2018, 1, 7),
                             dt.date(2018, 1, 14), dt.date(2018, 1, 21)])
DEFAULT_BINS = 2000


def recency_scored_rows(t: SourceTables, dates: Calendar = EVALUATION_DATES,
                        offset: int = 7) -> DataFrame:
    """Churn-labelled rows scored by days since the latest delivery (a recency baseline).

    (internal_user_id, input_date, label, score): label is the churn label,
    and the score is larger the longer a member has gone without a box.
    """
    labels = churn_labels(t.members, t.subscription_events, t.menu_boxes, t.member_discounts,
                          dates, offset)
    recency = (tenure_features(t.members, t.menu_boxes, dates)
               .select(F.col("cutoff").alias("input_date"), USER,
                       F.col("days_from_most_recent_delivery").cast("double").alias("score")))
    return labels.join(recency, ["input_date", USER]).select(
        USER, "input_date", F.col("canceled").alias("label"), "score")


def confusion_matrix(df: DataFrame, true_col: str, pred_col: str,
                     classes: Sequence) -> DataFrame:
    """Counts for every (true, predicted) pair of ``classes``, zero cells included.

    ``share`` is the count over its true-class total, null when that total is 0.
    """
    spark = df.sparkSession
    counts = df.groupBy(F.col(true_col).alias("true_class"),
                        F.col(pred_col).alias("predicted_class")).agg(F.count(F.lit(1)).alias("n"))
    cells = spark.createDataFrame([(a, b) for a in classes for b in classes],
                                  ["true_class", "predicted_class"])
    cells = cells.select(F.col("true_class").cast(counts.schema["true_class"].dataType),
                         F.col("predicted_class").cast(counts.schema["predicted_class"].dataType))
    full = cells.join(counts, ["true_class", "predicted_class"], "left")
    by_true = Window.partitionBy("true_class")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return full.select("true_class", "predicted_class", n.alias("count"),
                       F.try_divide(n.cast("double"), F.sum(n).over(by_true)).alias("share"))


def binary_at_k(df: DataFrame, score: str, k: float) -> DataFrame:
    """Flag rows scoring strictly above the score at position floor(n*k) of the descending order.

    ``k >= 1`` is a percentage (1 means 1 %), ``k < 1`` a fraction.  Rows tied
    with that score get 0, so fewer than k percent may be flagged; when the
    position is past the end (k = 100) every row is flagged.
    """
    summary = totals_above(score_summary(df, score), score, ["n"])
    total = summary.agg(F.sum("n").alias("_total"))
    # The cutoff score covers the position: n_above <= p < n_above + n.
    located = summary.crossJoin(F.broadcast(total))
    # Multiplied before it is divided: 100 * 0.29 would fall short of 29.
    position = F.floor(F.col("_total") * k / 100 if k >= 1 else F.col("_total") * k)
    cut = (located.where((F.col("n_above") <= position) & (position < F.col("n_above") + F.col("n")))
           .select(F.col(score).alias("_cut")))
    flagged = df.join(F.broadcast(cut), how="left")  # at most one cutoff row
    return flagged.select(*df.columns,
                          F.when(F.col("_cut").isNull() | (F.col(score) > F.col("_cut")), 1)
                          .otherwise(0).alias("flag"))


def precision_recall_by_population(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score t: rows at or above t, precision, recall and population share."""
    summary = totals_above(score_summary(df, score, label), score, ["n", "n_pos"])
    totals = summary.agg(F.sum("n").alias("_rows"), F.sum("n_pos").alias("_positives"))
    at_or_above = F.col("n_above") + F.col("n")
    pos_at_or_above = F.col("n_pos_above") + F.col("n_pos")
    return summary.crossJoin(F.broadcast(totals)).select(
        F.col(score).cast("double").alias("threshold"),
        at_or_above.cast("bigint").alias("n_at_or_above"),
        (pos_at_or_above / at_or_above).alias("precision"),
        F.try_divide(pos_at_or_above.cast("double"), F.col("_positives")).alias("recall"),
        (at_or_above / F.col("_rows")).alias("population_share"))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Exact ROC AUC with ties counting half: one row (auc, n_pos, n_neg).

    Per distinct score s: positives at s times (negatives below s plus half
    the negatives at s), summed and divided by n_pos * n_neg.
    """
    summary = totals_above(score_summary(df, score, label), score, ["n", "n_pos"])
    neg_at = F.col("n") - F.col("n_pos")
    neg_above = F.col("n_above") - F.col("n_pos_above")
    terms = summary.select(
        "n", "n_pos", neg_at.alias("_neg_at"), neg_above.alias("_neg_above"))
    totals = terms.agg(F.sum("n_pos").alias("_P"),
                       F.sum(F.col("n") - F.col("n_pos")).alias("_N"))
    pairs = terms.crossJoin(F.broadcast(totals)).select(
        "_P", "_N",
        (F.col("n_pos").cast("double")
         * (F.col("_N") - F.col("_neg_above") - F.col("_neg_at") + F.col("_neg_at") * 0.5))
        .alias("_wins"))
    return _auc_row(pairs)


def _auc_row(pairs: DataFrame) -> DataFrame:
    out = pairs.agg(F.sum("_wins").alias("_wins"), F.first("_P").alias("_P"),
                    F.first("_N").alias("_N"))
    return out.select(
        F.when((F.col("_P") > 0) & (F.col("_N") > 0),
               F.col("_wins") / (F.col("_P") * F.col("_N"))).alias("auc"),
        F.coalesce(F.col("_P"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("_N"), F.lit(0)).cast("bigint").alias("n_neg"))


def roc_auc_binned(df: DataFrame, label: str, score: str, bins: int = DEFAULT_BINS) -> DataFrame:
    """ROC AUC from ``bins`` score bins of about equal counts: scores in one bin count as ties.

    One pass finds the quantiles, whatever the range of the scores, and one aggregation leaves
    at most ``bins`` rows; the cumulative sums run over that bounded table.
    """
    shares = [i / bins for i in range(1, bins)]
    cuts = df.agg(F.array_distinct(F.percentile_approx(score, shares, 10 * bins)).alias("_cuts"))
    binned = df.crossJoin(F.broadcast(cuts)).select(
        cuts_below(F.col("_cuts"), F.col(score)).alias("_bin"),
        F.col(label).alias("_label"))
    per_bin = binned.groupBy("_bin").agg(F.count_if("_label").alias("n_pos"),
                                         F.count_if(~F.col("_label")).alias("n_neg"))
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    pairs = per_bin.select(
        F.sum("n_pos").over(everyone).alias("_P"), F.sum("n_neg").over(everyone).alias("_N"),
        (F.col("n_pos").cast("double")
         * (F.coalesce(F.sum("n_neg").over(below), F.lit(0)) + F.col("n_neg") * 0.5))
        .alias("_wins"))
    return _auc_row(pairs)


# --------------------------------------------------------------------------- runnable queries

def run_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Recency baseline at 14 days against churn labels."""
    s = recency_scored_rows(SourceTables(spark, root))
    return confusion_matrix(s.withColumn("_pred", F.col("score") >= 14), "label", "_pred",
                            [False, True])


def run_binary_at_k(spark: SparkSession, root: str) -> DataFrame:
    """Top-10 % flags of the recency baseline."""
    s = recency_scored_rows(SourceTables(spark, root))
    return binary_at_k(s, "score", 10).select(USER, "input_date", "score", "flag")


def run_precision_recall_by_population(spark: SparkSession, root: str) -> DataFrame:
    return precision_recall_by_population(recency_scored_rows(SourceTables(spark, root)),
                                          "label", "score")


def run_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return roc_auc(recency_scored_rows(SourceTables(spark, root)), "label", "score")


def run_roc_auc_binned(spark: SparkSession, root: str) -> DataFrame:
    return roc_auc_binned(recency_scored_rows(SourceTables(spark, root)), "label", "score")


# --------------------------------------------------------------------------- reference SQL

_SCORED_CTE = (
    "WITH " + __import__("churnlens.plans.cohorts", fromlist=["x"])._snapshot_members_sql(
        "SELECT unnest([" + ", ".join(f"DATE '{d.isoformat()}'" for d in
                                      EVALUATION_DATES.union(EVALUATION_DATES.shifted(7)).dates)
        + "]) AS cutoff").split("WITH ", 1)[1]
    + """,
labels AS (
  SELECT s.cutoff AS input_date, s.internal_user_id,
    NOT EXISTS (SELECT 1 FROM snap n WHERE n.internal_user_id = s.internal_user_id
                AND n.cutoff = s.cutoff + 7) AS label
  FROM snap s WHERE s.cutoff IN (""" + ", ".join(
        f"DATE '{d.isoformat()}'" for d in EVALUATION_DATES.dates) + """)),
recency AS (
  SELECT l.input_date, l.internal_user_id, l.label,
    CAST(l.input_date - max(b.delivery_date) AS DOUBLE) AS score
  FROM labels l JOIN menu_boxes b ON b.internal_user_id = l.internal_user_id
   AND b.status = 'shipped' AND b.delivery_schedule_type = 'normal'
   AND b.delivery_date <= l.input_date
  GROUP BY 1, 2, 3)
""")

CONFUSION_MATRIX_SQL = _SCORED_CTE + """,
cells AS (SELECT * FROM (VALUES (false), (true)) a(true_class),
                        (VALUES (false), (true)) b(predicted_class)),
c AS (SELECT label AS t, score >= 14 AS p, count(*) AS n FROM recency GROUP BY 1, 2)
SELECT cells.true_class, cells.predicted_class, coalesce(c.n, 0) AS count,
  CAST(coalesce(c.n, 0) AS DOUBLE)
    / nullif(sum(coalesce(c.n, 0)) OVER (PARTITION BY cells.true_class), 0) AS share
FROM cells LEFT JOIN c ON c.t = cells.true_class AND c.p = cells.predicted_class
"""

BINARY_AT_K_SQL = _SCORED_CTE + """,
ordered AS (SELECT score, row_number() OVER (ORDER BY score DESC) - 1 AS pos FROM recency),
cut AS (SELECT score AS c FROM ordered
        WHERE pos = (SELECT CAST(floor(count(*) * 10 / 100.0) AS BIGINT) FROM recency))
SELECT r.internal_user_id, r.input_date, r.score,
  CASE WHEN (SELECT count(*) FROM cut) = 0 OR r.score > (SELECT c FROM cut) THEN 1 ELSE 0 END AS flag
FROM recency r
"""

PRECISION_RECALL_BY_POPULATION_SQL = _SCORED_CTE + """
SELECT t.score AS threshold,
  (SELECT count(*) FROM recency r WHERE r.score >= t.score) AS n_at_or_above,
  (SELECT count(*) FILTER (WHERE label) FROM recency r WHERE r.score >= t.score)::DOUBLE
    / (SELECT count(*) FROM recency r WHERE r.score >= t.score) AS precision,
  (SELECT count(*) FILTER (WHERE label) FROM recency r WHERE r.score >= t.score)::DOUBLE
    / nullif((SELECT count(*) FILTER (WHERE label) FROM recency), 0) AS recall,
  (SELECT count(*) FROM recency r WHERE r.score >= t.score)::DOUBLE
    / (SELECT count(*) FROM recency) AS population_share
FROM (SELECT DISTINCT score FROM recency) t
"""

ROC_AUC_SQL = _SCORED_CTE + """,
p AS (SELECT score FROM recency WHERE label),
n AS (SELECT score FROM recency WHERE NOT label)
SELECT
  CASE WHEN (SELECT count(*) FROM p) > 0 AND (SELECT count(*) FROM n) > 0 THEN
    (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
     FROM p, n) / ((SELECT count(*) FROM p) * (SELECT count(*) FROM n)) END AS auc,
  (SELECT count(*) FROM p) AS n_pos, (SELECT count(*) FROM n) AS n_neg
"""

ROC_AUC_BINNED_SQL = ROC_AUC_SQL
