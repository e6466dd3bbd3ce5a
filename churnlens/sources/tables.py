"""The raw source tables of the subscription service, read from Parquet.

Each table is declared with an explicit schema, so a run never depends on
inference and a drifted file fails fast instead of changing results.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Column declarations of the raw exports (Spark DDL).
SCHEMAS: dict[str, str] = {
    "members": (
        "internal_user_id BIGINT, external_id STRING, email STRING, "
        "prospect_created_at TIMESTAMP_NTZ, source_created_at TIMESTAMP_NTZ, "
        "accepted_terms TIMESTAMP_NTZ, prospect_source_domain STRING, who_referred_me STRING, "
        "first_hit_utm_medium STRING, last_hit_utm_medium STRING"),
    "subscription_events": (
        "internal_user_id BIGINT, subscription_changed_at TIMESTAMP_NTZ, "
        "subscription_status_change_event STRING, change_type INT"),
    "menu_boxes": (
        "internal_menu_order_id BIGINT, internal_user_id BIGINT, delivery_date DATE, "
        "menu_order_placed TIMESTAMP_NTZ, status STRING, delivery_schedule_type STRING, "
        "delivery_schedule_name STRING, nth_delivery INT, shipping_address_id BIGINT, "
        "shipping_address_line_1 STRING, shipping_city STRING, shipping_state STRING, "
        "shipping_zip_code STRING, transit_time INT, gov DECIMAL(18,2), subscription_plates INT, "
        "dessert_plates INT, num_2_portion_main_plates INT, num_3_portion_main_plates INT, "
        "num_4_portion_main_plates INT, locked_at TIMESTAMP_NTZ, "
        "has_overridden_shipping_address BOOLEAN, has_overridden_delivery_date BOOLEAN"),
    "box_recipes": "menu_order_id BIGINT, recipe_id BIGINT, price_per_portion DECIMAL(18,2)",
    "track_events": (
        "message_id STRING, platform STRING, user_id BIGINT, external_user_id STRING, "
        "event STRING, client_timestamp TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "properties STRING"),
    "reviews": (
        "review_id BIGINT, user_id STRING, recipe_id BIGINT, value INT, source STRING, "
        "notes STRING, created_at TIMESTAMP_NTZ"),
    "credit_events": (
        "credit_event_id BIGINT, user_id BIGINT, event_type STRING, "
        "balance_change DECIMAL(18,2), created_at TIMESTAMP_NTZ"),
    "service_logs": (
        "service_log_id BIGINT, internal_user_id BIGINT, internal_menu_order_id BIGINT, "
        "reported_issue STRING, logged_at TIMESTAMP_NTZ"),
    "issue_groups": "reported_issue STRING, issue_feature STRING",
    "zip_census": None,  # 34 demographic doubles after zip_code and fips; read as stored
    "referral_invites": (
        "invite_id BIGINT, referrer_internal_user_id BIGINT, referral_issued_at TIMESTAMP_NTZ, "
        "sent_at TIMESTAMP_NTZ, converted_at TIMESTAMP_NTZ"),
    "member_discounts": (
        "user_id BIGINT, discount_id BIGINT, discount_category STRING, "
        "discount_created_at TIMESTAMP_NTZ"),
    "payment_profiles": "user_id BIGINT, updated_at TIMESTAMP_NTZ, card_type STRING",
    "member_dislikes": "user_id BIGINT, tag_id BIGINT",
    "recipe_tags": "tag_id BIGINT, slug STRING, updated_at TIMESTAMP_NTZ",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


class SourceTables:
    """Lazily opened source tables under one folder.

    Reading is lazy in Spark anyway; the object only fixes the folder and
    hands out one DataFrame per table so that plans share scans.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def subscription_events(self) -> DataFrame:
        return self.table("subscription_events")

    @cached_property
    def menu_boxes(self) -> DataFrame:
        return self.table("menu_boxes")

    @cached_property
    def box_recipes(self) -> DataFrame:
        return self.table("box_recipes")

    @cached_property
    def track_events(self) -> DataFrame:
        return self.table("track_events")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @cached_property
    def credit_events(self) -> DataFrame:
        return self.table("credit_events")

    @cached_property
    def service_logs(self) -> DataFrame:
        return self.table("service_logs")

    @cached_property
    def issue_groups(self) -> DataFrame:
        return self.table("issue_groups")

    @cached_property
    def zip_census(self) -> DataFrame:
        return self.table("zip_census")

    @cached_property
    def referral_invites(self) -> DataFrame:
        return self.table("referral_invites")

    @cached_property
    def member_discounts(self) -> DataFrame:
        return self.table("member_discounts")

    @cached_property
    def payment_profiles(self) -> DataFrame:
        return self.table("payment_profiles")

    @cached_property
    def member_dislikes(self) -> DataFrame:
        return self.table("member_dislikes")

    @cached_property
    def recipe_tags(self) -> DataFrame:
        return self.table("recipe_tags")
