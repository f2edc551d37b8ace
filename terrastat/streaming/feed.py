"""The listing feed as a stream: the latest state and the price history of every listing.

Batches arrive in the order of ``feed_time``.  Each listing's state holds the time up to which
its rows are known, and rows up to that time are ignored, so that a batch may come twice.
Both jobs take the folder of their stored state, and go on from it when they run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.layers import STATE_SCHEMA, merge_feed_batch, parse_feed
from ..session import scratch_path
from ..sources.tables import table_path
from .state import StoredState, process_new_files

SPELL_SCHEMA = ("listing_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, price double, change_pct double, "
                "known_to timestamp_ntz, current boolean")


def merge_latest(batch: DataFrame, state: StoredState) -> None:
    """Upsert a batch into the latest state and store it as a new version."""
    folder = state.new_folder()
    merge_feed_batch(latest_state(state), batch).write.parquet(folder)
    state.switch([folder])


def latest_state(state: StoredState) -> DataFrame:
    """listing_id, its latest values, and how many revisions arrived from when to when."""
    return state.read(state.folders(), STATE_SCHEMA)


def price_spells(batch: DataFrame, current: DataFrame) -> DataFrame:
    """Spells that a batch begins or ends, and all others that still hold.

    ``current`` has each listing's latest spell.  Consecutive rows with the same price are one spell.
    """
    new = parse_feed(batch).where(F.col("price").isNotNull()).dropDuplicates(["listing_id", "feed_time"])
    new = new.join(current.select("listing_id", "known_to"), "listing_id", "left")
    new = new.where(F.col("known_to").isNull() | (F.col("feed_time") > F.col("known_to")))
    rows = current.select("listing_id", "valid_from", "price", "change_pct", "known_to").unionByName(new.select(
        "listing_id", F.col("feed_time").alias("valid_from"), "price", F.lit(None).cast("double").alias("change_pct"),
        F.col("feed_time").alias("known_to")))
    listing = Window.partitionBy("listing_id")
    order = listing.orderBy("valid_from")
    before = F.col("before")
    begun = rows.select("*", F.lag("price").over(order).alias("before"), F.max("known_to").over(listing).alias("known"))
    begun = begun.where(before.isNull() | (before != F.col("price"))).withColumn("valid_to", F.lead("valid_from").over(order))
    change = F.when(before.isNull(), F.col("change_pct")).when(before != 0, 100 * (F.col("price") / before - 1))
    return begun.select("listing_id", "valid_from", "valid_to", "price", change.alias("change_pct"),
                        F.col("known").alias("known_to"), F.col("valid_to").isNull().alias("current"))


def merge_prices(batch: DataFrame, state: StoredState) -> None:
    """Add a batch to the price history.  Spells that ended are written once; the current ones with every version."""
    folders, folder = state.folders(), state.new_folder()
    current = state.read(folders[-1:], SPELL_SCHEMA).where("current")
    price_spells(batch, current).write.partitionBy("current").parquet(folder)
    state.switch([*folders, folder])


def price_history(state: StoredState) -> DataFrame:
    """One row per spell: the price, when it held (to null: still), and its change in percent."""
    folders = state.folders()
    ended = state.read(folders, SPELL_SCHEMA).where("not current")
    current = state.read(folders[-1:], SPELL_SCHEMA).where("current")
    return ended.unionByName(current).select("listing_id", "valid_from", "valid_to", "price", "change_pct")


def feed_latest_state(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """The latest revision of every listing in the feed, from the stored state below ``state_dir``."""
    root = state_dir or scratch_path(spark, "feed-state")
    process_new_files(spark, table_path(folder, "listing_feed"), root, merge_latest)
    return latest_state(StoredState(spark, root))


def feed_price_history(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Every price that a listing was offered at and the time it held, from the stored history below ``state_dir``."""
    root = state_dir or scratch_path(spark, "price-history")
    process_new_files(spark, table_path(folder, "listing_feed"), root, merge_prices)
    return price_history(StoredState(spark, root))
