"""Reports on vault loads, runs and deployments."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import DEFAULT_ALGORITHM
from strongroom.operators.digests import pack_digests, unpack_digests
from strongroom.operators.entity_rows import derived_hashes, union_identities
from strongroom.operators.frames import count_table, create_local_frame, union_all
from strongroom.plans.entities import Entity
from strongroom.vault.catalog import get_row_counts
from strongroom.vault.store import Vault


def count_rows_per_load(vault: Vault, entities: Sequence[Entity]) -> DataFrame:
    """Return the stored ``row_count`` for each ``entity`` and ``load_ts``."""
    load_times_df = union_all(
        df.selectExpr(
            f"'{entity.name}' AS entity", f"{entity.time_columns[0]} AS load_ts"
        )
        for entity, df in vault.read_all(entities).items()
    )
    return load_times_df.groupBy("entity", "load_ts").agg(
        F.count("*").alias("row_count")
    )


def build_run_report(
    vault: Vault, before: Mapping[Entity, DataFrame], rebuilt: Collection[Entity]
) -> DataFrame:
    """Report each entity's rebuild status, row counts before and after a run, and oldest load time.

    ``before`` is the snapshot returned by :meth:`Vault.read_all` before the run.
    """
    entities = list({entity.name: entity for entity in (*before, *rebuilt)}.values())
    counts_df = count_table(
        "entity",
        rows_before={entity.name: df for entity, df in before.items()},
        rows_after=vault.read_by_name(entities),
    )
    loads_by_entity = count_rows_per_load(vault, entities).groupBy("entity")
    oldest_load_df = loads_by_entity.agg(F.min("load_ts").alias("oldest_load_ts"))
    return counts_df.join(oldest_load_df, "entity", "left").select(
        "entity",
        F.col("entity").isin([entity.name for entity in rebuilt]).alias("rebuilt"),
        "rows_before",
        "rows_after",
        "oldest_load_ts",
    )


def build_deployment_report(vault: Vault, actions: Mapping[Entity, str]) -> DataFrame:
    """Report each deployed entity's ``action`` and current target lag, row count and latest load."""
    rows = [
        (e.name, action, vault.status(e.name).entity.target_lag)
        for e, action in actions.items()
    ]
    deployed_df = create_local_frame(
        vault.spark, rows, "entity string, action string, target_lag string"
    )
    aggregations = F.sum("row_count").alias("row_count"), F.max("load_ts").alias(
        "newest_load_ts"
    )
    stats_df = (
        count_rows_per_load(vault, list(actions)).groupBy("entity").agg(*aggregations)
    )
    return deployed_df.join(stats_df, "entity", "left").fillna(0)


def get_run_progress(vault: Vault, run_id: str) -> DataFrame:
    """Return the entities a resumable run has finished, with their attempt number and row count."""
    finished = [
        status for status in vault.statuses() if status.details.get("run_id") == run_id
    ]
    rows = [(status.entity.name, status.details["attempt"]) for status in finished]
    attempts_df = create_local_frame(vault.spark, rows, "entity string, attempt int")
    return attempts_df.join(
        get_row_counts(vault, [status.entity for status in finished]), "entity"
    )


def diff_snapshots(
    before: Mapping[Entity, DataFrame],
    after: Mapping[Entity, DataFrame],
    algorithm: str = DEFAULT_ALGORITHM,
) -> DataFrame:
    """Return the rows ``added`` or ``removed`` between two snapshots of the same entities.

    As an optimization, hubs and links hashed with ``algorithm`` are first compared on their
    business keys, which are shorter than the hashes. The result does not depend on ``algorithm``.
    """

    def get_net_changes(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
        return (
            df.groupBy(*group_by)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign != 0")
        )

    def diff_entity(entity: Entity) -> DataFrame:
        identity = entity.identity
        old_df = before[entity]
        new_df = after[entity]
        compare_by_keys = not entity.payload and old_df.dtypes == new_df.dtypes
        keys, hash_exprs = (
            (entity.keys, derived_hashes(entity, algorithm))
            if compare_by_keys
            else ((), {})
        )
        old_df = old_df.select(*identity, *keys, F.lit(-1).alias("_sign"))
        new_df = new_df.select(*identity, *keys, F.lit(1).alias("_sign"))
        packed_df = pack_digests(old_df.union(new_df), identity, hash_exprs)
        changes_df = unpack_digests(
            get_net_changes(packed_df, [*identity, *keys]), identity, hash_exprs
        )
        if compare_by_keys:
            # Rows with the same hash count as the same row, even if their business keys differ.
            changes_df = get_net_changes(changes_df, identity)
        return changes_df.withColumn(
            "change_kind", F.expr("if(_sign > 0, 'added', 'removed')")
        )

    return union_identities(
        {entity: diff_entity(entity) for entity in after}, "change_kind"
    )
