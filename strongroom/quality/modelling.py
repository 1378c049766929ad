"""Metrics that inform Data Vault modelling decisions.

They show which hub a column describes, which columns need a separate satellite, and which key is
a link's driving key. Each metric aggregates by key first, so even a hot key reduces to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strongroom.operators.entity_rows import distinct_rows, has_keys
from strongroom.operators.frames import union_all
from strongroom.plans.entities import Entity
from strongroom.sources.tables import LANDED_AT, Sources


def analyze_payload_placement(source_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measure how well each business key of a source determines each payload column.

    A column depends on a key if rows with the same key and landing time have the same value in it.
    ``repeated_landings`` counts (key, landing time) groups with multiple rows, and ``conflicts``
    counts those with differing values. ``is_best`` flags the key with the lowest conflict rate.
    """
    payload_columns = [
        name for name in source_df.columns if name not in (*keys, LANDED_AT)
    ]

    def count_conflicts(key: str) -> DataFrame:
        return (
            _flag_conflicts(
                source_df.filter(F.isnotnull(key)), [key, LANDED_AT], payload_columns
            )
            .filter("_rows > 1")
            .agg(
                F.lit(key).alias("business_key"),
                F.count("*").alias("repeated_landings"),
                *(F.count_if(name).alias(name) for name in payload_columns),
            )
            .unpivot(
                ["business_key", "repeated_landings"],
                payload_columns,
                "column_name",
                "conflicts",
            )
        )

    conflict_rate = F.try_divide("conflicts", "repeated_landings")
    window = Window.partitionBy("column_name").orderBy(
        conflict_rate.asc_nulls_last(), "business_key"
    )
    return union_all(map(count_conflicts, keys)).select(
        "column_name",
        "business_key",
        "repeated_landings",
        "conflicts",
        (F.row_number().over(window) == 1).alias("is_best"),
    )


def compute_change_rates(satellites: Sequence[Entity], sources: Sources) -> DataFrame:
    """Count, per payload column, the keys where it changed and those where only it changed.

    Every change stores the full payload again, so a column that often changes independently is
    better split into its own satellite.
    """

    def compute_satellite_rates(satellite: Entity) -> DataFrame:
        valid_df = sources[satellite.source].filter(has_keys(satellite))
        is_single_change = (
            sum(F.col(name).cast("int") for name in satellite.payload) == 1
        )
        column_stats = (
            F.struct(
                F.lit(satellite.name).alias("entity"),
                F.lit(name).alias("column_name"),
                F.count("*").alias("parent_keys"),
                F.count_if(name).alias("changed_keys"),
                F.count_if(F.col(name) & is_single_change).alias("changed_alone"),
            )
            for name in satellite.payload
        )
        changes_df = _flag_conflicts(valid_df, satellite.keys, satellite.payload)
        return changes_df.select(F.inline(F.array(*column_stats)))

    return union_all(map(compute_satellite_rates, satellites))


def compute_link_cardinality(links: Sequence[Entity], sources: Sources) -> DataFrame:
    """Compute, per link key, the number of values with multiple link rows and the maximum fan-out.

    A key that almost always maps to a single link row can be the driving key for effectivity.
    """

    def compute_key_cardinality(link: Entity, key: str) -> DataFrame:
        link_df = distinct_rows(sources[link.source], link)
        return (
            link_df.groupBy(key)
            .agg(F.count("*").alias("_partners"))
            .selectExpr(
                f"'{link.name}' AS link",
                f"'{key}' AS business_key",
                "count(*) AS key_values",
                "count_if(_partners > 1) AS values_with_several",
                "zeroifnull(max(_partners)) AS most_partners",
                "zeroifnull(sum(_partners)) AS link_rows",
            )
        )

    return union_all(
        compute_key_cardinality(link, key) for link in links for key in link.keys
    )


def _flag_conflicts(
    df: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's row count (``_rows``) and a flag per column for differing values.

    Null strings count as ``''``. Comparing min and max hashes avoids collecting a group's values.
    """
    string_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    hashed_df = df.fillna("", string_columns).withColumns(
        {name: F.xxhash64(name) for name in columns}
    )
    conflict_flags = ((F.min(name) != F.max(name)).alias(name) for name in columns)
    return hashed_df.groupBy(*group_keys).agg(
        F.count("*").alias("_rows"), *conflict_flags
    )
