"""Card type of each member's newest payment profile that has one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.asof import CUTOFF, Calendar, latest_values
from churnlens.plans.calendar import WEEKLY_CUTOFFS
from churnlens.sources.tables import SourceTables

USER = "internal_user_id"


def payment_card(payment_profiles: DataFrame, cal: Calendar) -> DataFrame:
    """``card_type`` of the newest profile with a type updated on or before each cutoff.

    ``payment_profiles`` has ``user_id``, ``updated_at`` and ``card_type``.
    Ties at the newest instant take the smallest card type.
    """
    typed = (payment_profiles.where(F.col("card_type").isNotNull())
             .groupBy(F.col("user_id").alias(USER), "updated_at")
             .agg(F.min("card_type").alias("card_type")))
    return (latest_values(typed, [USER], "updated_at", cal, ["card_type"])
            .select(CUTOFF, USER, "card_type"))


def run_payment_card(spark: SparkSession, root: str) -> DataFrame:
    """Card types at the weekly cutoffs."""
    return payment_card(SourceTables(spark, root).payment_profiles, WEEKLY_CUTOFFS)
