"""Exact global order statistics without a single-partition window.

Ranking a whole table with an unpartitioned window sends every row to one
task.  Here rows are first cut into ordered buckets (by quantile splits of
the values, or by the high bits of a hash), each bucket is totalled, bucket
offsets are accumulated over the small table of totals, and exact positions
are finished with a window inside each bucket only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.joins import null_safe_join

DEFAULT_BINS = 1024
HASH_BITS = 16


def cuts_below(cuts: Column, value: Column) -> Column:
    """How many of the sorted ``cuts`` lie at or below the value, by halving the range."""
    steps = F.sequence(F.lit(1), F.ceil(F.log2(F.size(cuts) + 1)).cast("int") + 1)
    start = F.struct(F.lit(0).alias("low"), F.size(cuts).alias("high"))

    def halve(range_: Column, _: Column) -> Column:
        low, high = range_["low"], range_["high"]
        middle = F.floor((low + high) / 2).cast("int")
        below = (low < high) & (F.get(cuts, middle) <= value)
        return F.struct(F.when(below, middle + 1).otherwise(low).alias("low"),
                        F.when(below | (low >= high), high).otherwise(middle).alias("high"))

    return F.aggregate(steps, start, halve, lambda r: r["low"])


def value_buckets(df: DataFrame, column: str, bins: int = DEFAULT_BINS,
                  groups: Sequence[str] = ()) -> DataFrame:
    """Add ``_bucket``: ascending bucket index of ``column`` between approximate quantiles.

    The cuts only need to be sorted, not exact, so approximate quantiles (a bounded sketch) are
    enough.  They are part of the plan: nothing runs before the result is asked for.  Nulls come
    first and NaNs last.  ``groups`` have cuts of their own; they must be few, never null, and
    known from the query, as their cuts are broadcast.
    """
    value = F.col(column).cast("double")
    shares = [i / bins for i in range(1, bins)]
    cuts = df.groupBy(*groups).agg(F.array_distinct(F.percentile_approx(
        F.when(~F.isnan(value), value), shares, 4 * bins)).alias("_cuts"))
    joined = (df.join(F.broadcast(cuts), list(groups)) if groups
              else df.crossJoin(F.broadcast(cuts)))
    bucket = F.when(value.isNotNull(), cuts_below(F.col("_cuts"), value))
    return joined.withColumn("_bucket", F.coalesce(bucket, F.lit(-1))).drop("_cuts")


def totals_above(summary: DataFrame, column: str, sums: Sequence[str],
                 bins: int = DEFAULT_BINS, groups: Sequence[str] = ()) -> DataFrame:
    """For a table with one row per distinct value of ``column``, add ``{s}_above`` per sum.

    ``{s}_above`` is the total of ``s`` over rows whose value is strictly
    greater, within the same of the few ``groups`` if any are given.  Buckets are totalled and
    their offsets accumulated over at most ``bins`` rows; the exact running total is finished
    inside each bucket.
    """
    b = value_buckets(summary, column, bins, groups)
    per_bucket = b.groupBy(*groups, "_bucket").agg(*[F.sum(s).alias(f"_b_{s}") for s in sums])
    over_buckets = (Window.partitionBy(*groups).orderBy(F.desc("_bucket"))
                    .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.select(
        *groups, "_bucket",
        *[F.coalesce(F.sum(f"_b_{s}").over(over_buckets), F.lit(0)).alias(f"_o_{s}")
          for s in sums])
    inside = (Window.partitionBy(*groups, "_bucket").orderBy(F.desc(column))
              .rowsBetween(Window.unboundedPreceding, -1))
    joined = b.join(F.broadcast(offsets), [*groups, "_bucket"])
    return joined.select(
        *summary.columns,
        *[(F.col(f"_o_{s}") + F.coalesce(F.sum(s).over(inside), F.lit(0))).alias(f"{s}_above")
          for s in sums])


def score_summary(df: DataFrame, score: str, label: str | None = None) -> DataFrame:
    """One row per distinct score: ``n`` rows and, with a label, ``n_pos`` true labels."""
    aggs = [F.count(F.lit(1)).alias("n")]
    if label is not None:
        aggs.append(F.count_if(F.col(label)).alias("n_pos"))
    return df.groupBy(score).agg(*aggs)


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Column,
                       tiebreak: Sequence[str], bits: int = HASH_BITS) -> DataFrame:
    """Add ``_rank``: the exact 0-based position of each row in its group by a 64-bit ``order``.

    ``order`` should be spread evenly (a hash), so that the ``2**bits``
    ordered buckets taken from its high bits are balanced; ties are broken
    by ``tiebreak``; a null group is a group.  A group holding most rows is still split over all
    buckets, so no task sees a whole group.
    """
    staged = (df.withColumn("_order", order.cast("long"))
              .withColumn("_bucket", F.shiftright(F.col("_order"), 64 - bits)))
    counts = staged.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (Window.partitionBy(*groups).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*groups, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy("_order", *tiebreak)
    ranked = null_safe_join(staged, offsets, [*groups, "_bucket"])
    return (ranked.withColumn("_rank", F.col("_offset") + F.row_number().over(inside) - 1)
            .drop("_order", "_bucket", "_offset"))
