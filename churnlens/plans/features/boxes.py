"""Feature blocks over weekly box slots: delivery history, order and recipe measures, defaults.

Every block is a function of the boxes table and a calendar.  Order, early
order, tenure and default-address measures all come from one rollup,
:func:`box_totals`, so a snapshot with every block scans the boxes for them
once, however many cutoffs are asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions import day_diff, week_diff, weekday_name
from churnlens.operators.asof import (
    CUTOFF, Calendar, first_of, horizon_totals, lifetime_totals, on_cutoffs_from)
from churnlens.plans.calendar import ACTIVITY_FLOOR, WEEKLY_CUTOFFS, WEEKLY_CUTOFFS_SQL
from churnlens.sources.tables import SourceTables

USER = "internal_user_id"


def _shipped() -> F.Column:
    return F.col("status") == "shipped"


def _normal() -> F.Column:
    return F.col("delivery_schedule_type") == "normal"


MONTH_DAYS = 28


def _one_if(cond) -> F.Column:
    return F.when(cond, F.lit(1).cast("bigint"))


def _delivery_dates() -> dict[str, F.Column]:
    """What a shipped normal box adds to the delivery history: two minima and a maximum."""
    return {"first_delivery_date": F.col("delivery_date"),
            "first_order_billed_date": F.to_date("menu_order_placed"),
            "most_recent_delivery_date": F.col("delivery_date")}


def delivery_cohorts(menu_boxes: DataFrame, cal: Calendar) -> DataFrame:
    """First and latest delivery date and first billing date of shipped normal boxes by T."""
    rows = menu_boxes.where(_shipped() & _normal()).select(
        USER, "delivery_date", *[c.alias(n) for n, c in _delivery_dates().items()])
    out = lifetime_totals(rows, [USER], "delivery_date", cal,
                          mins=["first_delivery_date", "first_order_billed_date"],
                          maxs=["most_recent_delivery_date"])
    return out.select(CUTOFF, USER, "first_delivery_date", "first_order_billed_date",
                      "most_recent_delivery_date")


def box_slots(menu_boxes: DataFrame, cal: Calendar) -> DataFrame:
    """Per member, schedule name and status: the earliest normal box date on or before T.

    The earliest date of a group is fixed once it exists, so the group is
    computed once and placed on every cutoff from that date on.
    """
    slots = (menu_boxes.where(_normal()).groupBy(USER, "delivery_schedule_name", "status")
             .agg(F.min("delivery_date").alias("slot_date")))
    return (on_cutoffs_from(slots, "slot_date", cal)
            .select(CUTOFF, USER, "delivery_schedule_name", "status",
                    F.col("slot_date").alias("delivery_date")))


def _earliest(wanted: F.Column, *keys: str) -> F.Column:
    return F.min(F.when(wanted, F.col("delivery_date"))).over(Window.partitionBy(USER, *keys))


def box_history(menu_boxes: DataFrame) -> DataFrame:
    """The boxes with what follows from a member's other boxes; it never changes with T.

    Boxes are dealt by member once; every window then works inside a task.  Columns that a caller
    doesn't use cost nothing.
    """
    date, delivered = F.col("delivery_date"), _shipped() & _normal()
    place = F.struct("shipping_city", "shipping_state", "shipping_zip_code")
    schedule = "delivery_schedule_name"
    return menu_boxes.repartition(USER).withColumns({
        "_first_date": _earliest(delivered),
        "_slot_date": _earliest(_normal(), schedule, "status"),
        "_shipped_slot_date": _earliest(delivered, schedule),
        # One box for each schedule that a member had delivered: the earliest.
        "_opens_schedule": first_of([USER, schedule], delivered & date.isNotNull(), "delivery_date"),
        # The first box (smallest id) of each member and date supplies the address.
        "_place": F.min_by(place, "internal_menu_order_id").over(
            Window.partitionBy(USER, "delivery_date"))})


def _order_measures() -> dict[str, F.Column]:
    """What a box on its schedule's first slot date adds to the order measures."""
    plates = {k: F.col(f"num_{k}_portion_main_plates") > 0 for k in (2, 3, 4)}
    of_shipped = {
        "num_deliveries": F.lit(1).cast("bigint"),
        "_transit_sum": F.col("transit_time").cast("bigint"),
        "_transit_n": _one_if(F.col("transit_time").isNotNull()),
        "total_gov": F.col("gov"),
        "_gov_n": _one_if(F.col("gov").isNotNull()),
        "total_subscription_plates": F.col("subscription_plates").cast("bigint"),
        "_plates_n": _one_if(F.col("subscription_plates").isNotNull()),
        "total_dessert_plates": F.col("dessert_plates").cast("bigint"),
        **{f"num_{k}_serving_boxes": _one_if(some) for k, some in plates.items()},
        "num_addresses_delivered": _one_if(F.col("_new_address"))}
    return {"_rows": F.lit(1).cast("bigint"), "num_canceled_orders": _one_if(F.col("status") == "canceled"),
            **{name: F.when(_shipped(), value) for name, value in of_shipped.items()}}


def box_totals(menu_boxes: DataFrame, cal: Calendar, floor: dt.date = ACTIVITY_FLOOR,
               dates: tuple[str, ...] = ("delivery_date", "locked_at")) -> DataFrame:
    """Every lifetime and four-week total over boxes, one row per member and cutoff.

    A box counts from its delivery date on, and for the default day and address from the date it was
    locked; ``dates`` leaves out one of the two.  The features are read off with
    :func:`tenure_days`, :func:`early_orders`, :func:`orders` and :func:`default_places`.
    """
    date, delivered = F.col("delivery_date"), _shipped() & _normal()
    on_slot = ((date == F.col("_slot_date")) & (date >= F.lit(floor)) & F.col(USER).isNotNull()
               & F.col("delivery_schedule_name").isNotNull() & F.col("status").isNotNull())
    boxes = box_history(menu_boxes).withColumn("_on_slot", on_slot)
    address = F.when(F.col("_on_slot") & _shipped(),
                     F.concat("shipping_address_line_1", "shipping_zip_code"))
    boxes = boxes.withColumn("_address", address)
    boxes = boxes.withColumn("_new_address", first_of(
        [USER, "_address"], F.col("_address").isNotNull(), "delivery_date"))
    weeks = week_diff(F.col("_first_date"), date)
    by_delivery = {
        **{n: F.when(delivered, c) for n, c in _delivery_dates().items()},
        "num_boxes_first_4_weeks": _one_if(F.col("_opens_schedule") & (weeks < 4)),
        "ordered_week_4": _one_if(F.col("_opens_schedule") & (weeks == 3)),
        **{n: F.when(F.col("_on_slot"), c) for n, c in _order_measures().items()},
        "_address": F.col("_address")}
    by_lock = {
        "_locks": F.lit(1).cast("bigint"),
        "_day_date": F.when(~F.col("has_overridden_delivery_date"), date),
        "_default": F.when(~F.col("has_overridden_shipping_address") & date.isNotNull(),
                           F.struct("delivery_date", "_place"))}
    counts_from = F.col("_counts_from")
    facts = boxes.withColumn("_counts_from", F.explode(F.array(*map(F.lit, dates)))).select(
        USER, F.when(counts_from == "locked_at", F.to_date("locked_at")).otherwise(date).alias("_start"),
        *[F.when(counts_from == "delivery_date", c).alias(n) for n, c in by_delivery.items()],
        *[F.when(counts_from == "locked_at", c).alias(n) for n, c in by_lock.items()])
    return horizon_totals(
        facts, [USER], "_start", cal, {"_month": MONTH_DAYS},
        ["num_deliveries", "num_canceled_orders", "total_gov", "_gov_n", "total_dessert_plates"],
        {"num_addresses_delivered": "_address"},
        sums=["num_boxes_first_4_weeks", "ordered_week_4", *_order_measures(), "_locks"],
        mins=["first_delivery_date", "first_order_billed_date"],
        maxs=["most_recent_delivery_date", "_day_date", "_default"])


def _mean(total: str, n: str) -> F.Column:
    return F.col(total).cast("double") / F.col(n)


def early_orders() -> list[F.Column]:
    return [F.col("num_boxes_first_4_weeks"), F.col("ordered_week_4")]


def orders() -> list[F.Column]:
    """The eighteen order measures of a row of :func:`box_totals`; null without a counted box."""
    return [
        F.col("num_deliveries"), F.col("num_canceled_orders"),
        F.when(F.col("_rows") > 0, F.coalesce("num_addresses_delivered", F.lit(0)))
        .cast("bigint").alias("num_addresses_delivered"),
        _mean("_transit_sum", "_transit_n").alias("avg_transit_time"),
        F.col("total_gov").cast("decimal(28,2)").alias("total_gov"),
        _mean("total_gov", "_gov_n").alias("avg_gov"),
        F.col("total_subscription_plates"), F.col("total_dessert_plates"),
        _mean("total_subscription_plates", "_plates_n").alias("avg_plates_per_box"),
        *[F.col(f"num_{k}_serving_boxes") for k in (2, 3, 4)],
        F.col("num_deliveries_month"), F.col("num_canceled_orders_month"),
        F.when(F.col("_rows") > 0, F.coalesce("num_addresses_delivered_month", F.lit(0)))
        .cast("bigint").alias("num_addresses_delivered_month"),
        F.col("total_gov_month").cast("decimal(28,2)").alias("total_gov_month"),
        _mean("total_gov_month", "_gov_n_month").alias("avg_gov_month"),
        F.col("total_dessert_plates_month")]


def default_places() -> list[F.Column]:
    """Weekday of the default delivery day, and the default address's city, state and zip."""
    place = F.col("_default._place")
    return [weekday_name(F.col("_day_date")).alias("preferred_delivery_day"),
            place.shipping_city.alias("city"), place.shipping_state.alias("state"),
            place.shipping_zip_code.alias("zip_code")]


def tenure_days() -> list[F.Column]:
    """Days between a member's milestones and the delivery dates of :func:`delivery_cohorts`."""
    first = F.col("first_delivery_date")
    return [
        day_diff("prospect_created_at", first).alias("days_from_email_submission_to_first_delivery"),
        day_diff("source_created_at", first).alias("days_from_account_creation_to_first_delivery"),
        day_diff("accepted_terms", first).alias("days_from_accepting_terms_to_first_delivery"),
        day_diff("first_order_billed_date", first).alias("days_from_conversion_to_first_delivery"),
        day_diff("most_recent_delivery_date", CUTOFF).alias("days_from_most_recent_delivery")]


def early_order_rate(menu_boxes: DataFrame, cal: Calendar) -> DataFrame:
    """Shipped slots within four Sunday weeks of the first delivery, and those in week four."""
    totals = box_totals(menu_boxes.where(_normal() & _shipped()), cal, dates=("delivery_date",))
    return (totals.where(F.col("num_boxes_first_4_weeks").isNotNull())
            .select(CUTOFF, USER, *early_orders()))


def order_features(menu_boxes: DataFrame, cal: Calendar,
                   floor: dt.date = ACTIVITY_FLOOR) -> DataFrame:
    """Eighteen order measures over the boxes on each schedule's first slot date since ``floor``."""
    totals = box_totals(menu_boxes, cal, floor, ("delivery_date",))
    return totals.where(F.col("_rows").isNotNull()).select(CUTOFF, USER, *orders())


def recipe_features(menu_boxes: DataFrame, box_recipes: DataFrame, cal: Calendar,
                    floor: dt.date = ACTIVITY_FLOOR) -> DataFrame:
    """Recipes ordered, distinct recipes and mean portion price in first-slot shipped boxes."""
    date = F.col("delivery_date")
    boxes = (box_history(menu_boxes.where(_shipped()))
             .where((date == F.col("_shipped_slot_date")) & (date >= F.lit(floor))
                    & F.col("delivery_schedule_name").isNotNull() & F.col(USER).isNotNull())
             .select(F.col("internal_menu_order_id").alias("menu_order_id"), USER, "delivery_date"))
    ordered = box_recipes.join(boxes, "menu_order_id")
    facts = ordered.select(
        USER, "delivery_date", F.lit(1).cast("bigint").alias("total_recipes_ordered"),
        F.col("price_per_portion").alias("_price_sum"),
        _one_if(F.col("price_per_portion").isNotNull()).alias("_price_n"),
        _one_if(first_of([USER, "recipe_id"], F.lit(True), "delivery_date")).alias("distinct_recipes_ordered"))
    out = lifetime_totals(facts, [USER], "delivery_date", cal,
                          sums=["total_recipes_ordered", "_price_sum", "_price_n",
                                "distinct_recipes_ordered"])
    return out.select(CUTOFF, USER, "total_recipes_ordered", "distinct_recipes_ordered",
                      _mean("_price_sum", "_price_n").alias("avg_portion_price"))


def tenure_features(members: DataFrame, menu_boxes: DataFrame, cal: Calendar) -> DataFrame:
    """Days from sign-up milestones to the first delivery, and days since the latest delivery."""
    m = members.select(USER, "prospect_created_at", "source_created_at", "accepted_terms")
    return delivery_cohorts(menu_boxes, cal).join(m, USER).select(CUTOFF, USER, *tenure_days())


def delivery_defaults(menu_boxes: DataFrame, cal: Calendar) -> DataFrame:
    """Weekday of the latest locked box on its default day; city, state, zip at the default address."""
    totals = box_totals(menu_boxes, cal, dates=("locked_at",))
    return totals.where(F.col("_locks").isNotNull()).select(CUTOFF, USER, *default_places())


def census_by_zip(zip_census: DataFrame) -> DataFrame:
    """One census row per zip: the one with the smallest county code."""
    values = [c for c in zip_census.columns if c != "zip_code"]
    picked = (zip_census.groupBy("zip_code")
              .agg(F.min_by(F.struct(*values), "fips").alias("_row")))
    return picked.select("zip_code", *[F.col(f"_row.{c}").alias(c) for c in values])


def with_demographics(defaults: DataFrame, zip_census: DataFrame) -> DataFrame:
    """Add the census columns of each row's ``zip_code`` (first five characters)."""
    census = census_by_zip(zip_census).withColumnRenamed("zip_code", "_zip5")
    return defaults.join(census, F.substring("zip_code", 1, 5) == F.col("_zip5"), "left").drop("_zip5")


def zip_demographics(menu_boxes: DataFrame, zip_census: DataFrame, cal: Calendar) -> DataFrame:
    """Census demographics of each member's default delivery zip."""
    defaults = delivery_defaults(menu_boxes, cal).select(CUTOFF, USER, "zip_code")
    return with_demographics(defaults, zip_census)


def split_and_aggregate(menu_boxes: DataFrame, cutoff: dt.date,
                        roles: dict[str, list[str]] | None = None) -> DataFrame:
    """Per-member roll-up of shipped boxes up to ``cutoff``, one aggregate per role list.

    Roles: sum, average, max, min, any (some non-null value true) and all
    (every non-null value true).  Outputs are named ``{role}_{column}``.
    """
    roles = roles or {"sum": ["gov", "dessert_plates"], "average": ["transit_time"],
                      "max": ["delivery_date"], "min": ["delivery_date"],
                      "any": ["has_overridden_delivery_date"],
                      "all": ["has_overridden_shipping_address"]}
    fns = {"sum": F.sum, "average": lambda c: F.avg(F.col(c).cast("double")),
           "max": F.max, "min": F.min, "any": F.bool_or, "all": F.bool_and}
    prefix = {"average": "avg"}
    rows = menu_boxes.where(_shipped() & (F.col("delivery_date") <= F.lit(cutoff)))
    aggs = []
    for role, cols in roles.items():
        if role not in fns:
            raise ValueError(f"unknown role {role!r}")
        aggs += [fns[role](c).alias(f"{prefix.get(role, role)}_{c}") for c in cols]
    return rows.groupBy(USER).agg(*aggs)


# --------------------------------------------------------------------------- runnable queries

# Single cutoff of the per-member roll-up: the newest weekly input date.
ROLLUP_CUTOFF = WEEKLY_CUTOFFS.last


def run_delivery_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return delivery_cohorts(SourceTables(spark, root).menu_boxes, WEEKLY_CUTOFFS)


def run_box_slots(spark: SparkSession, root: str) -> DataFrame:
    return box_slots(SourceTables(spark, root).menu_boxes, WEEKLY_CUTOFFS)


def run_early_order_rate(spark: SparkSession, root: str) -> DataFrame:
    return early_order_rate(SourceTables(spark, root).menu_boxes, WEEKLY_CUTOFFS)


def run_order_features(spark: SparkSession, root: str) -> DataFrame:
    return order_features(SourceTables(spark, root).menu_boxes, WEEKLY_CUTOFFS)


def run_recipe_features(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return recipe_features(t.menu_boxes, t.box_recipes, WEEKLY_CUTOFFS)


def run_tenure_features(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return tenure_features(t.members, t.menu_boxes, WEEKLY_CUTOFFS)


def run_delivery_defaults(spark: SparkSession, root: str) -> DataFrame:
    return delivery_defaults(SourceTables(spark, root).menu_boxes, WEEKLY_CUTOFFS)


def run_zip_demographics(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return zip_demographics(t.menu_boxes, t.zip_census, WEEKLY_CUTOFFS)


def run_split_and_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return split_and_aggregate(SourceTables(spark, root).menu_boxes, ROLLUP_CUTOFF)


# --------------------------------------------------------------------------- reference SQL

_COHORTS_CTE = f"""
cutoffs AS ({WEEKLY_CUTOFFS_SQL}),
coh AS (
  SELECT c.cutoff, b.internal_user_id, min(b.delivery_date) AS first_delivery_date,
         min(CAST(b.menu_order_placed AS DATE)) AS first_order_billed_date,
         max(b.delivery_date) AS most_recent_delivery_date
  FROM menu_boxes b JOIN cutoffs c ON b.delivery_date <= c.cutoff
  WHERE b.status = 'shipped' AND b.delivery_schedule_type = 'normal'
  GROUP BY 1, 2),
slots AS (
  SELECT c.cutoff, b.internal_user_id, b.delivery_schedule_name, b.status,
         min(b.delivery_date) AS delivery_date
  FROM menu_boxes b JOIN cutoffs c ON b.delivery_date <= c.cutoff
  WHERE b.delivery_schedule_type = 'normal'
  GROUP BY 1, 2, 3, 4)
"""

DELIVERY_COHORTS_SQL = "WITH " + _COHORTS_CTE + "SELECT * FROM coh"

BOX_SLOTS_SQL = "WITH " + _COHORTS_CTE + "SELECT * FROM slots"

EARLY_ORDER_RATE_SQL = "WITH " + _COHORTS_CTE + """,
w AS (
  SELECT coh.cutoff, coh.internal_user_id,
    floor((s.delivery_date - DATE '1970-01-04') / 7)
      - floor((coh.first_delivery_date - DATE '1970-01-04') / 7) AS weeks
  FROM coh JOIN slots s ON s.cutoff = coh.cutoff AND s.internal_user_id = coh.internal_user_id
  WHERE s.status = 'shipped')
SELECT cutoff, internal_user_id, CAST(count(*) AS BIGINT) AS num_boxes_first_4_weeks,
       CAST(sum(CASE WHEN weeks = 3 THEN 1 END) AS BIGINT) AS ordered_week_4
FROM w WHERE weeks < 4 GROUP BY 1, 2
"""

ORDER_FEATURES_SQL = "WITH " + _COHORTS_CTE + """,
b AS (
  SELECT s.cutoff, m.* FROM menu_boxes m JOIN slots s
    ON m.internal_user_id = s.internal_user_id
   AND m.delivery_schedule_name = s.delivery_schedule_name
   AND m.delivery_date = s.delivery_date AND m.status = s.status
  WHERE s.delivery_date >= DATE '2017-01-01')
SELECT cutoff, internal_user_id,
  sum(CASE WHEN status = 'shipped' THEN 1 END) AS num_deliveries,
  sum(CASE WHEN status = 'canceled' THEN 1 END) AS num_canceled_orders,
  count(DISTINCT CASE WHEN status = 'shipped'
        THEN shipping_address_line_1 || shipping_zip_code END) AS num_addresses_delivered,
  avg(CASE WHEN status = 'shipped' THEN transit_time END) AS avg_transit_time,
  sum(CASE WHEN status = 'shipped' THEN gov END) AS total_gov,
  avg(CASE WHEN status = 'shipped' THEN gov END) AS avg_gov,
  sum(CASE WHEN status = 'shipped' THEN subscription_plates END) AS total_subscription_plates,
  sum(CASE WHEN status = 'shipped' THEN dessert_plates END) AS total_dessert_plates,
  avg(CASE WHEN status = 'shipped' THEN subscription_plates END) AS avg_plates_per_box,
  sum(CASE WHEN status = 'shipped' AND num_2_portion_main_plates > 0 THEN 1 END) AS num_2_serving_boxes,
  sum(CASE WHEN status = 'shipped' AND num_3_portion_main_plates > 0 THEN 1 END) AS num_3_serving_boxes,
  sum(CASE WHEN status = 'shipped' AND num_4_portion_main_plates > 0 THEN 1 END) AS num_4_serving_boxes,
  sum(CASE WHEN status = 'shipped' AND delivery_date >= cutoff - 28 THEN 1 END) AS num_deliveries_month,
  sum(CASE WHEN status = 'canceled' AND delivery_date >= cutoff - 28 THEN 1 END)
    AS num_canceled_orders_month,
  count(DISTINCT CASE WHEN status = 'shipped' AND delivery_date >= cutoff - 28
        THEN shipping_address_line_1 || shipping_zip_code END) AS num_addresses_delivered_month,
  sum(CASE WHEN status = 'shipped' AND delivery_date >= cutoff - 28 THEN gov END) AS total_gov_month,
  avg(CASE WHEN status = 'shipped' AND delivery_date >= cutoff - 28 THEN gov END) AS avg_gov_month,
  sum(CASE WHEN status = 'shipped' AND delivery_date >= cutoff - 28 THEN dessert_plates END)
    AS total_dessert_plates_month
FROM b GROUP BY 1, 2
"""

RECIPE_FEATURES_SQL = "WITH " + _COHORTS_CTE + """,
b AS (
  SELECT s.cutoff, m.internal_user_id, m.internal_menu_order_id FROM menu_boxes m JOIN slots s
    ON m.internal_user_id = s.internal_user_id
   AND m.delivery_schedule_name = s.delivery_schedule_name AND m.delivery_date = s.delivery_date
  WHERE m.status = 'shipped' AND s.status = 'shipped' AND s.delivery_date >= DATE '2017-01-01')
SELECT b.cutoff, b.internal_user_id, count(*) AS total_recipes_ordered,
       count(DISTINCT r.recipe_id) AS distinct_recipes_ordered,
       avg(r.price_per_portion) AS avg_portion_price
FROM b JOIN box_recipes r ON r.menu_order_id = b.internal_menu_order_id
GROUP BY 1, 2
"""

TENURE_FEATURES_SQL = "WITH " + _COHORTS_CTE + """
SELECT coh.cutoff, coh.internal_user_id,
  coh.first_delivery_date - CAST(m.prospect_created_at AS DATE)
    AS days_from_email_submission_to_first_delivery,
  coh.first_delivery_date - CAST(m.source_created_at AS DATE)
    AS days_from_account_creation_to_first_delivery,
  coh.first_delivery_date - CAST(m.accepted_terms AS DATE)
    AS days_from_accepting_terms_to_first_delivery,
  coh.first_delivery_date - coh.first_order_billed_date AS days_from_conversion_to_first_delivery,
  coh.cutoff - coh.most_recent_delivery_date AS days_from_most_recent_delivery
FROM coh JOIN members m ON m.internal_user_id = coh.internal_user_id
"""

_DEFAULTS_CTE = f"""
cutoffs AS ({WEEKLY_CUTOFFS_SQL}),
d AS (
  SELECT c.cutoff, b.internal_user_id,
    max(CASE WHEN b.has_overridden_delivery_date = false THEN b.delivery_date END) AS day_date,
    max(CASE WHEN b.has_overridden_shipping_address = false THEN b.delivery_date END) AS address_date
  FROM menu_boxes b JOIN cutoffs c ON CAST(b.locked_at AS DATE) <= c.cutoff
  WHERE b.locked_at IS NOT NULL GROUP BY 1, 2),
first_box AS (
  SELECT internal_user_id, delivery_date, shipping_city, shipping_state, shipping_zip_code,
    row_number() OVER (PARTITION BY internal_user_id, delivery_date
                       ORDER BY internal_menu_order_id) AS rn
  FROM menu_boxes),
defaults AS (
  SELECT d.cutoff, d.internal_user_id, dayname(d.day_date) AS preferred_delivery_day,
    f.shipping_city AS city, f.shipping_state AS state, f.shipping_zip_code AS zip_code
  FROM d LEFT JOIN first_box f ON f.internal_user_id = d.internal_user_id
   AND f.delivery_date = d.address_date AND f.rn = 1)
"""

DELIVERY_DEFAULTS_SQL = "WITH " + _DEFAULTS_CTE + "SELECT * FROM defaults"

ZIP_DEMOGRAPHICS_SQL = "WITH " + _DEFAULTS_CTE + """,
census AS (
  SELECT * FROM zip_census
  QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY fips) = 1)
SELECT d.cutoff, d.internal_user_id, d.zip_code, c.* EXCLUDE (zip_code)
FROM defaults d LEFT JOIN census c ON c.zip_code = left(d.zip_code, 5)
"""

SPLIT_AND_AGGREGATE_SQL = f"""
SELECT internal_user_id, sum(gov) AS sum_gov, sum(dessert_plates) AS sum_dessert_plates,
  avg(transit_time) AS avg_transit_time, max(delivery_date) AS max_delivery_date,
  min(delivery_date) AS min_delivery_date,
  bool_or(has_overridden_delivery_date) AS any_has_overridden_delivery_date,
  bool_and(has_overridden_shipping_address) AS all_has_overridden_shipping_address
FROM menu_boxes
WHERE status = 'shipped' AND delivery_date <= DATE '{ROLLUP_CUTOFF.isoformat()}'
GROUP BY 1
"""
