"""Infer a Data Vault model from source tables that have not been modelled yet.

Business keys are inferred from column names, and relationships from the data. The proposal uses
the JSON format of :mod:`strongroom.plans.specs`, so it can be edited and then built.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, IntegralType, StringType

from strongroom.plans.entities import HUB, LINK, SATELLITE
from strongroom.quality.modelling import analyze_payload_placement
from strongroom.sources.tables import LANDED_AT, Sources

KEY_SUFFIX_PATTERN = re.compile(r"_(id|key)$")


class SourceProfile(NamedTuple):
    """The uniqueness ratio (distinct values / rows) and payload columns of each key in a source."""

    uniqueness: dict[str, float]
    payloads: dict[str, list[str]]


def propose_vault(sources: Sources) -> dict[str, Any]:
    """Return hub, link and satellite specs that cover every source column of an atomic type.

    Each key gets a hub, loaded from the source where its uniqueness is highest. Within a source,
    the key with the highest uniqueness is linked to each other key. Each non-key column is assigned
    to a satellite of the key that best determines it. Sources without a key are skipped.
    """
    profiles = {
        name: profile for name, df in sources.items() if (profile := profile_source(df))
    }
    hubs, links, satellites = [], {}, []
    for key in dict.fromkeys(
        key for profile in profiles.values() for key in profile.uniqueness
    ):
        hub_source = max(
            profiles, key=lambda name: profiles[name].uniqueness.get(key, -1)
        )
        hubs.append(
            _build_spec(f"HUB_{_strip_key_suffix(key)}", HUB, hub_source, [key])
        )
    for name, profile in profiles.items():
        main_key = max(profile.uniqueness, key=profile.uniqueness.get)
        for other_key in (key for key in profile.uniqueness if key != main_key):
            entity_name = (
                f"LINK_{_strip_key_suffix(main_key)}_{_strip_key_suffix(other_key)}"
            )
            key_pair = [main_key, other_key]
            links.setdefault(
                frozenset(key_pair), _build_spec(entity_name, LINK, name, key_pair)
            )
        for key, payload in profile.payloads.items():
            entity_name = f"SAT_{_strip_key_suffix(key)}_{name.upper()}"
            hub_name = f"HUB_{_strip_key_suffix(key)}"
            satellites.append(
                _build_spec(entity_name, SATELLITE, name, payload, parent_hub=hub_name)
            )
    return {"entities": [*hubs, *links.values(), *satellites]}


def profile_source(source_df: DataFrame) -> SourceProfile | None:
    """Profile a full source. Return None if no string or integer column has a key suffix."""
    atomic_fields = [
        f
        for f in source_df.schema
        if isinstance(f.dataType, AtomicType) and f.name != LANDED_AT
    ]
    key_fields = [
        field for field in atomic_fields if KEY_SUFFIX_PATTERN.search(field.name)
    ]
    keys = [
        field.name
        for field in key_fields
        if isinstance(field.dataType, (IntegralType, StringType))
    ]
    if not keys:
        return None
    row_count, *distinct_counts = source_df.agg(
        F.count("*"), *map(F.approx_count_distinct, keys)
    ).first()
    uniqueness = {
        key: count / max(row_count, 1) for key, count in zip(keys, distinct_counts)
    }

    attributes = [field.name for field in atomic_fields if field.name not in keys]
    conflict_rates = {}
    if attributes and len(keys) > 1:
        landed_at = (
            F.col(LANDED_AT)
            if LANDED_AT in source_df.columns
            else F.lit(0).alias(LANDED_AT)
        )
        for row in analyze_payload_placement(
            source_df.select(*keys, *attributes, landed_at), keys
        ).collect():
            rate = row.conflicts / max(row.repeated_landings, 1)
            conflict_rates[row.column_name, row.business_key] = rate
    payloads: dict[str, list[str]] = {}
    for column in attributes:
        best_key = min(
            keys,
            key=lambda key: (conflict_rates.get((column, key), 0), -uniqueness[key]),
        )
        payloads.setdefault(best_key, []).append(column)
    return SourceProfile(uniqueness, payloads)


def _strip_key_suffix(key: str) -> str:
    return KEY_SUFFIX_PATTERN.sub("", key).upper()


def _build_spec(
    name: str, kind: str, source: str, columns: Sequence[str], **meta: str
) -> dict[str, Any]:
    column_options = (
        {} if kind == SATELLITE else {"isBusinessKey": True, "tests": ["not_null"]}
    )
    return {
        "name": name,
        "columns": [{"name": column.upper(), **column_options} for column in columns],
        "meta": {"dv_type": kind, "source_table": source.upper(), **meta},
    }
