"""Monitor the vault's source streams for null keys, late rows and late-arriving hub keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from strongroom.functions.hashing import hash_columns
from strongroom.functions.times import parse_lag
from strongroom.operators.dedup import greatest_per_key
from strongroom.operators.entity_rows import has_keys
from strongroom.operators.frames import union_all
from strongroom.operators.skew import find_hot_keys, salted_join
from strongroom.plans.entities import Entity
from strongroom.sinks.merges import read_pruned_by_keys, upsert
from strongroom.sources.tables import LANDED_AT
from strongroom.streaming.batches import batch_writer
from strongroom.vault.store import Vault


def landing_monitor_writer(
    vault: Vault,
    table: str,
    orders: DataFrame,
    keys: Sequence[str],
    window: str = "6 hours",
    late_after_days: int = 7,
) -> DataStreamWriter:
    """Build a writer that maintains total, null-key and late row counts per landing-time window.

    Spark keeps one state row per window regardless of volume, and emits the windows that a
    micro-batch updated. These overwrite the stored totals, so a replay does not double count.
    """
    tables = vault.tables
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    is_late = f"datediff(date({LANDED_AT}), order_date) > {late_after_days}"
    totals_df = orders.groupBy(F.window(LANDED_AT, window)).agg(
        F.expr("count(*) AS source_rows"),
        F.expr(f"count_if({has_null_key}) AS null_key_rows"),
        F.expr(f"count_if({is_late}) AS late_rows"),
        F.max(LANDED_AT).alias("last_landed_at"),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if tables.state(table):
            batch_df = batch_df.unionByName(tables.read(table))
        tables.replace(
            table, greatest_per_key(batch_df, ["window_start"], ["source_rows"])
        )

    totals_df = totals_df.selectExpr(
        "window.start AS window_start", "* EXCEPT (window)"
    )
    return batch_writer(vault, table.lower(), totals_df, process_batch).outputMode(
        "update"
    )


def late_hub_writer(
    vault: Vault,
    table: str,
    link: Entity,
    link_stream: DataFrame,
    hub: Entity,
    hub_stream: DataFrame,
) -> DataStreamWriter:
    """Build a writer that flags links whose hub key is missing or landed past the hub's target lag.

    A key's earliest landing time can only decrease, so an on-time link row never becomes late.
    The only state needed is the flagged links and each key's earliest landing in ``<table>_KEYS``.
    A micro-batch recomputes flags only for the keys it contains.
    """
    tables, key = vault.tables, hub.key
    keys_table = f"{table}_KEYS"
    key_landed_at = f"{key.removesuffix('_id')}_landed_at"
    events_df = union_all(
        [
            link_stream.filter(has_keys(link)).selectExpr(
                *link.keys, f"{LANDED_AT} AS linked_at"
            ),
            hub_stream.filter(has_keys(hub)).selectExpr(
                key, f"{LANDED_AT} AS {key_landed_at}"
            ),
        ],
        fill=True,
    )
    is_late = F.col(key_landed_at) > F.col("linked_at") + F.lit(
        parse_lag(hub.target_lag)
    )
    status = (
        F.when(F.isnull(key_landed_at), "missing").when(is_late, "late").alias("status")
    )
    hash_key = hash_columns(link.keys, vault.algorithm).alias(link.hash_key)

    def get_earliest_landings(df: DataFrame) -> DataFrame:
        return df.groupBy(key).agg(F.min(key_landed_at).alias(key_landed_at))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        hub_events_df = batch_df.filter("linked_at IS NULL").select(key, key_landed_at)
        upsert(tables, keys_table, hub_events_df, key, get_earliest_landings)

        hub_keys_df = read_pruned_by_keys(tables, keys_table, batch_df, [key])

        def flag_links(df: DataFrame) -> DataFrame:
            links_df = df.filter("linked_at IS NOT NULL")
            earliest_df = links_df.groupBy(*link.keys).agg(
                F.min("linked_at").alias("linked_at")
            )
            joined_df = salted_join(
                earliest_df, hub_keys_df, key, "left", find_hot_keys(links_df, key)
            )
            flagged_df = joined_df.select(
                hash_key, *link.keys, "linked_at", key_landed_at, status
            )
            return flagged_df.filter("status IS NOT NULL")

        upsert(tables, table, batch_df, key, flag_links)

    return batch_writer(vault, table.lower(), events_df, process_batch)
