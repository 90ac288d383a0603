"""Jobs that change or search stored tables: restaurant versions, erasure of deleted users, orders of single customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from platewise.functions.timestamps import parse_utc_timestamp
from platewise.operators.dedup import latest_per_key
from platewise.operators.dimension import upsert_versions
from platewise.operators.keyed_table import KeyedTable
from platewise.plans.users import union_changes, users_current
from platewise.session import checkpoint_root, work_path
from platewise.sources.feeds import read_feed

# ---------------------------------------------------------------- restaurant versions

RESTAURANT_CUTS = ("2024-07-01 00:00:00",)
RESTAURANT_VERSION = ["restaurant_id", "name", "cuisine_type", "rating", "phone", "is_current", "valid_from", "valid_to"]


def upsert_restaurants(snapshots: DataFrame, path: str) -> DataFrame:
    """Apply restaurant snapshots to the dimension at ``path``; a change of name, cuisine, rating or phone opens a version.

    Of several snapshots of a restaurant at one time, the greatest row counts.
    """
    single = latest_per_key(snapshots, ["restaurant_id", "dt_current_timestamp"], []).select(
        "restaurant_id", "name", "cuisine_type", F.col("average_rating").alias("rating"),
        F.col("phone_number").alias("phone"), F.col("dt_current_timestamp").alias("valid_from"))
    return upsert_versions(path, single, ["restaurant_id"], ["name", "cuisine_type", "rating", "phone"]).select(
        *RESTAURANT_VERSION)


def restaurant_versions_job(spark: SparkSession, base: str, path: str | None = None,
                            cuts: Sequence[str] = RESTAURANT_CUTS) -> DataFrame:
    """The restaurant dimension after all snapshots, applied in batches that end at ``cuts`` (UTC)."""
    path = path or work_path(spark, "restaurant_versions")
    snapshots, time = read_feed(spark, base, "restaurant_src"), F.col("dt_current_timestamp")
    ends = [parse_utc_timestamp(F.lit(cut)) for cut in cuts]
    for start, end in zip([None, *ends], [*ends, None], strict=True):
        batch = snapshots if start is None else snapshots.where(time >= start)
        dimension = upsert_restaurants(batch if end is None else batch.where(time < end), path)
    return dimension


# ---------------------------------------------------------------- erasure

USER_OF_CHANGE = "coalesce(cpf, user_identifier)"


def deleted_users(app: DataFrame, profile: DataFrame) -> DataFrame:
    """``cpf`` of all users in the change feeds who deleted their account and did not come back."""
    changes = union_changes(app, profile)
    return changes.select("cpf").distinct().join(users_current(changes), "cpf", "left_anti")


def erase_users(users: DataFrame, orders: KeyedTable, app: KeyedTable, profile: KeyedTable) -> None:
    """Clear these users' key on orders and delete their change rows.

    Repeating it changes nothing.  A run that stopped halfway must be repeated
    with the same users: their deletions may be gone from the change tables.
    """
    orders.update(users, {"user_key": F.lit(None)})
    app.delete(users)
    profile.delete(users)


def erase_deleted_users_job(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Store orders and user changes under ``root``, erase deleted users in all three tables and return the orders."""
    root = root or work_path(spark, "erasure")
    keys = {"order_feed": "user_key", "app_user_changes": USER_OF_CHANGE, "profile_user_changes": "cpf"}
    tables = []
    for name, key in keys.items():
        feed = read_feed(spark, base, name)
        tables.append(KeyedTable(spark, f"{root}/{name}", feed.schema, key).write(feed))
    orders, app, profile = tables
    checkpoint_root(spark)
    erase_users(deleted_users(app.rows(), profile.rows()).checkpoint(), orders, app, profile)
    return orders.rows()


# ---------------------------------------------------------------- orders of single customers

def customer_orders_job(spark: SparkSession, base: str, customers: Sequence[str] | None = None,
                        path: str | None = None) -> DataFrame:
    """Store all orders for lookups by customer and return those of ``customers``, by default of the busiest one."""
    feed = read_feed(spark, base, "order_feed")
    table = KeyedTable(spark, path or work_path(spark, "orders_by_customer"), feed.schema, "user_key").write(feed)
    if customers is None:
        counts = feed.where("user_key IS NOT NULL").groupBy("user_key").count()
        customers = [row["user_key"] for row in counts.orderBy(F.desc("count"), F.col("user_key").cast(StringType())).head(1)]
    return table.find(customers)
