"""Point-in-time evaluation over many cutoff dates at once.

A *calendar* is a sorted, bounded list of cutoff dates.  Because it is
small and known on the driver, membership questions ("which cutoffs lie
between these two dates?", "what is the first cutoff on or after this
date?") are answered by row-local expressions: ``sequence`` arithmetic for
evenly spaced calendars and a literal array otherwise.  No join with the
calendar, no broadcast and no shuffle is needed to place a row on cutoffs.

Lifetime measures ("everything up to T") are computed without multiplying
rows by the number of cutoffs: each row is assigned to the first cutoff on
or after it, partial aggregates are combined map-side per (key, cutoff), and
a running aggregate over at most ``len(calendar)`` rows per key carries them
forward.  A key holding a third of all rows therefore costs no more than any
other key after the map-side combine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Upper bound on cutoffs per calendar; calendars are embedded in plans as literals.
MAX_CUTOFFS = 5000

CUTOFF = "cutoff"


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


class Calendar:
    """A sorted set of cutoff dates of bounded size."""

    def __init__(self, dates: Iterable):
        ds = sorted({_as_date(d) for d in dates})
        if not ds:
            raise ValueError("a calendar needs at least one cutoff date")
        if len(ds) > MAX_CUTOFFS:
            raise ValueError(f"{len(ds)} cutoffs exceed the bound of {MAX_CUTOFFS}")
        self.dates: tuple[dt.date, ...] = tuple(ds)
        gaps = {(b - a).days for a, b in zip(ds, ds[1:])}
        self.step: int | None = gaps.pop() if len(gaps) == 1 else (1 if len(ds) == 1 else None)

    def __len__(self) -> int:
        return len(self.dates)

    def __iter__(self):
        return iter(self.dates)

    def __repr__(self) -> str:
        return f"Calendar({[d.isoformat() for d in self.dates]})"

    @property
    def first(self) -> dt.date:
        return self.dates[0]

    @property
    def last(self) -> dt.date:
        return self.dates[-1]

    def shifted(self, days: int) -> "Calendar":
        return Calendar(d + dt.timedelta(days=days) for d in self.dates)

    def union(self, other: "Calendar") -> "Calendar":
        return Calendar(self.dates + other.dates)

    def frame(self, spark: SparkSession, name: str = CUTOFF) -> DataFrame:
        """One row per cutoff; tiny and of proven size."""
        return spark.createDataFrame([(d,) for d in self.dates], f"{name} DATE")

    def _array(self) -> Column:
        return F.array(*[F.lit(d) for d in self.dates])

    def first_on_or_after(self, d: Column) -> Column:
        """The smallest cutoff >= d, or null when d is after the last cutoff."""
        if self.step is not None and len(self.dates) > 1:
            first = F.lit(self.first)
            k = F.greatest(F.lit(0), F.ceil(F.datediff(d, first) / F.lit(self.step)))
            c = F.date_add(first, (k * F.lit(self.step)).cast("int"))
            return F.when(d <= F.lit(self.last), c)
        if len(self.dates) == 1:
            return F.when(d <= F.lit(self.last), F.lit(self.last))
        return F.element_at(F.filter(self._array(), lambda c: c >= d), 1)

    def between(self, lo: Column, hi: Column) -> Column:
        """Array of the cutoffs c with lo <= c <= hi (null or empty when none)."""
        if self.step is not None and len(self.dates) > 1:
            start = self.first_on_or_after(lo)
            stop = F.least(hi, F.lit(self.last))
            return F.when(
                start.isNotNull() & (start <= stop),
                F.sequence(start, stop, F.expr(f"INTERVAL {self.step} DAYS")))
        return F.filter(self._array(), lambda c: (c >= lo) & (c <= hi))


def assign_cutoff(df: DataFrame, date: Column | str, cal: Calendar) -> DataFrame:
    """Add ``cutoff`` = the first cutoff on or after ``date``; later rows are dropped.

    A row counts for its own cutoff and, through :func:`running_totals`, for
    every later one.
    """
    d = F.to_date(_col(date))
    return (df.where(d <= F.lit(cal.last))
              .withColumn(CUTOFF, cal.first_on_or_after(d)))


def on_cutoffs_between(df: DataFrame, lo: Column | str, hi: Column | str,
                       cal: Calendar) -> DataFrame:
    """One copy of each row per cutoff c with lo <= c <= hi, tagged ``cutoff``.

    The copies per row are bounded by the cutoffs inside the row's own range,
    so a trailing window of n days costs at most n / step + 1 copies.
    """
    lo_c, hi_c = F.to_date(_col(lo)), F.to_date(_col(hi))
    return (df.where((lo_c <= F.lit(cal.last)) & (hi_c >= F.lit(cal.first)))
              .withColumn(CUTOFF, F.explode(cal.between(lo_c, hi_c))))


def on_cutoffs_from(df: DataFrame, date: Column | str, cal: Calendar) -> DataFrame:
    """One copy of each row per cutoff on or after ``date``.

    Use on rows already reduced to one per key (for example a first date per
    member): the output then has exactly one row per (key, cutoff) of the
    result, so nothing is multiplied that is not in the answer.
    """
    return on_cutoffs_between(df, date, F.lit(cal.last), cal)


def running_totals(partials: DataFrame, keys: Sequence[str], cal: Calendar,
                   sums: Sequence[str] = (), mins: Sequence[str] = (),
                   maxs: Sequence[str] = (), own: Sequence[str] = ()) -> DataFrame:
    """Carry per-(key, cutoff) partial aggregates forward to every later cutoff.

    ``partials`` holds at most one row per (keys, cutoff), the aggregate of the
    rows assigned to that cutoff.  The result has one row per key and cutoff
    from the key's first cutoff on, with running sums, minima and maxima.  The
    window sees at most ``len(cal)`` rows per key.  Columns named in ``own``
    hold for their row's cutoff alone and are null where it is only carried on.
    """
    w = Window.partitionBy(*keys).orderBy(CUTOFF)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = ([F.sum(c).over(upto).alias(c) for c in sums]
              + [F.min(c).over(upto).alias(c) for c in mins]
              + [F.max(c).over(upto).alias(c) for c in maxs])
    sparse = partials.select(*keys, F.col(CUTOFF).alias("_own_cutoff"), *values, *own,
                             F.lead(CUTOFF).over(w).alias("_next_cutoff"))
    hi = F.coalesce(F.date_sub(F.col("_next_cutoff"), 1), F.lit(cal.last))
    dense = sparse.withColumn(CUTOFF, F.explode(cal.between(F.col("_own_cutoff"), hi)))
    return dense.select(*keys, CUTOFF, *sums, *mins, *maxs,
                        *[F.when(F.col(CUTOFF) == F.col("_own_cutoff"), F.col(c)).alias(c)
                          for c in own])


def lifetime_totals(df: DataFrame, keys: Sequence[str], date: Column | str, cal: Calendar,
                    sums: Sequence[str] = (), mins: Sequence[str] = (),
                    maxs: Sequence[str] = ()) -> DataFrame:
    """Sums, minima and maxima of columns over all rows dated on or before each cutoff.

    One row per (keys, cutoff) from the key's first row on.  Sums of only
    nulls stay null, as in SQL.
    """
    placed = assign_cutoff(df, date, cal)
    aggs = ([F.sum(c).alias(c) for c in sums] + [F.min(c).alias(c) for c in mins]
            + [F.max(c).alias(c) for c in maxs])
    partials = placed.groupBy(*keys, CUTOFF).agg(*aggs)
    return running_totals(partials, keys, cal, sums, mins, maxs)


def horizon_totals(df: DataFrame, keys: Sequence[str], start: Column | str, cal: Calendar,
                   trailing: dict[str, int], recent: Sequence[str] = (),
                   distinct: dict[str, str] | None = None, anchor: Column | str | None = None,
                   sums: Sequence[str] = (), mins: Sequence[str] = (),
                   maxs: Sequence[str] = ()) -> DataFrame:
    """:func:`lifetime_totals` and :func:`trailing_totals` of several windows in one pass.

    ``trailing`` maps a suffix to a number of days.  For each, the sums of the columns ``recent`` and
    the distinct values counted by ``distinct`` get columns of their names with the suffix.  They are
    null at cutoffs whose window holds no row (a distinct count may be 0 instead).  The source is read
    and shuffled once: a row is copied only to the cutoffs whose longest window holds it.
    """
    since, day = F.to_date(_col(start)), F.to_date(_col(start if anchor is None else anchor))
    placed = (df.where(since <= F.lit(cal.last))
              .withColumns({"_first": cal.first_on_or_after(since), "_day": day})
              .withColumn(CUTOFF, F.explode(cal.between(F.col("_first"), F.greatest(
                  F.col("_first"), F.date_add("_day", max(trailing.values())))))))
    is_first = F.col(CUTOFF) == F.col("_first")
    aggs = [f(F.when(is_first, F.col(c))).alias(c)
            for f, columns in ((F.sum, sums), (F.min, mins), (F.max, maxs)) for c in columns]
    own = []
    for suffix, days in trailing.items():
        inside = F.datediff(F.col(CUTOFF), F.col("_day")) <= days
        aggs += [F.sum(F.when(inside, F.col(c))).alias(f"{c}{suffix}") for c in recent]
        aggs += [F.count_distinct(F.when(inside, F.col(c))).alias(f"{name}{suffix}")
                 for name, c in (distinct or {}).items()]
        own += [f"{c}{suffix}" for c in (*recent, *(distinct or {}))]
    return running_totals(placed.groupBy(*keys, CUTOFF).agg(*aggs), keys, cal, sums, mins, maxs, own)


def first_of(keys: Sequence[str], wanted: Column, *order: Column | str) -> Column:
    """Whether a row is the first wanted one of its keys; counting these counts distinct keys."""
    among = Window.partitionBy(*keys).orderBy(F.when(wanted, 0).otherwise(1), *order)
    return wanted & (F.row_number().over(among) == 1)


def trailing_totals(df: DataFrame, keys: Sequence[str], start: Column | str,
                    anchor: Column | str, days: int, cal: Calendar,
                    sums: Sequence[str] = (), distinct: dict[str, str] | None = None) -> DataFrame:
    """Sums over rows that count at T and whose anchor date is >= T - days.

    A row counts for cutoff T when ``start <= T <= anchor + days``; for plain
    events ``start`` and ``anchor`` are the same date.  ``distinct`` maps an
    output name to a column counted distinct within the window.
    """
    hi = F.date_add(F.to_date(_col(anchor)), days)
    placed = on_cutoffs_between(df, start, hi, cal)
    aggs = [F.sum(c).alias(c) for c in sums]
    aggs += [F.count_distinct(F.col(c)).alias(name) for name, c in (distinct or {}).items()]
    return placed.groupBy(*keys, CUTOFF).agg(*aggs)


def first_time_on_cutoffs(df: DataFrame, keys: Sequence[str], date: Column | str,
                          cal: Calendar) -> DataFrame:
    """(keys, cutoff) for every cutoff on or after the key's earliest date.

    "Has at least one qualifying row by T" is "earliest qualifying date <= T";
    reducing to the earliest date first keeps the expansion to the size of
    the answer.
    """
    first = df.groupBy(*keys).agg(F.min(F.to_date(_col(date))).alias("_first_date"))
    return on_cutoffs_from(first, "_first_date", cal).select(*keys, CUTOFF)


def latest_state(df: DataFrame, keys: Sequence[str], ts: Column | str, cal: Calendar,
                 flag: Column | None = None) -> DataFrame:
    """The latest instant per key on or before each cutoff, compared by ``date(ts) <= T``.

    Returns (keys, cutoff, latest_ts[, latest_flag]) where ``latest_flag`` is
    true when any row at that instant satisfies ``flag``.  Rows are reduced
    map-side to one struct per (key, cutoff) before any shuffle.
    """
    t = _col(ts)
    state = F.struct(t.alias("ts"), F.coalesce(flag, F.lit(False)).alias("flag")) \
        if flag is not None else F.struct(t.alias("ts"))
    placed = assign_cutoff(df.select(*keys, t.alias("_ts"), state.alias("_state")), "_ts", cal)
    partials = placed.groupBy(*keys, CUTOFF).agg(F.max("_state").alias("_state"))
    dense = running_totals(partials, keys, cal, maxs=["_state"])
    out = [F.col("_state.ts").alias("latest_ts")]
    if flag is not None:
        out.append(F.col("_state.flag").alias("latest_flag"))
    return dense.select(*keys, CUTOFF, *out)


def latest_values(df: DataFrame, keys: Sequence[str], ts: Column | str, cal: Calendar,
                  values: Sequence[str]) -> DataFrame:
    """Values of the latest row on or before each cutoff, per key.

    Expects at most one row per key and instant (reduce ties first, for
    example with ``bool_or``).  Returns (keys, cutoff, latest_ts, values...).
    """
    t = _col(ts)
    state = F.struct(t.alias("ts"), *[F.col(v) for v in values])
    placed = assign_cutoff(df.select(*keys, t.alias("_ts"), state.alias("_state")), "_ts", cal)
    partials = placed.groupBy(*keys, CUTOFF).agg(F.max("_state").alias("_state"))
    dense = running_totals(partials, keys, cal, maxs=["_state"])
    return dense.select(*keys, CUTOFF, F.col("_state.ts").alias("latest_ts"),
                        *[F.col(f"_state.{v}").alias(v) for v in values])
