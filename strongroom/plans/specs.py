"""Define entities from specs in a JSON file or a config table instead of in code.

Invalid specs are skipped with a reason, so one bad entry does not block the others.
The JSON format is::

    {"entities": [{"name": "HUB_BUYER",
                   "columns": [{"name": "CUSTOMER_ID", "isBusinessKey": true}],
                   "meta": {"dv_type": "hub", "source_table": "LAKE.LANDING.RAW_CUSTOMERS"}}]}

A satellite references its hub in ``meta.parent_hub``, either another spec or an existing hub.
Optional fields are ``description``, ``meta.tags``, ``meta.target_lag``, ``meta.source_system``
and, per column, ``description`` and ``"tests": ["not_null"]``.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from strongroom.plans.entities import (
    HUB,
    LINK,
    NAME,
    SATELLITE,
    Entity,
    hub,
    link,
    satellite,
)
from strongroom.sources.tables import LANDED_AT, Sources

log = logging.getLogger(__name__)

MAX_SPECS = 10_000


@dataclass(frozen=True)
class EntitySpec:
    """An unvalidated entity spec. Any field may be missing or invalid."""

    name: str
    kind: str | None
    source_table: str | None
    parent_hub: str | None
    columns: tuple[str, ...]
    business_keys: tuple[str, ...]
    options: Mapping[str, Any] = field(default_factory=dict)

    @property
    def source(self) -> str:
        """The source table name without its database and schema."""
        return (self.source_table or "").rpartition(".")[2].lower()


class ResolvedSpecs(NamedTuple):
    """The entities created from valid specs, and the reason each invalid spec was skipped."""

    entities: list[Entity]
    skipped: dict[str, str]


def specs_from_json(path: str | Path) -> list[EntitySpec]:
    """Read entity specs from a JSON file."""
    return specs_from_document(json.loads(Path(path).read_text(encoding="utf-8")))


def specs_from_document(document: Mapping[str, Any]) -> list[EntitySpec]:
    """Read entity specs from a parsed JSON document."""
    return [_parse_json_spec(entry) for entry in document["entities"]]


def specs_from_table(specs_df: DataFrame) -> list[EntitySpec]:
    """Read one spec per row of a config table, which must be small enough to collect."""
    rows = specs_df.limit(MAX_SPECS + 1).collect()
    if len(rows) > MAX_SPECS:
        raise ValueError(
            f"more than {MAX_SPECS} descriptions; is this the right table?"
        )
    return [_parse_row_spec(row.asDict(recursive=True)) for row in rows]


def resolve_specs(
    specs: Iterable[EntitySpec],
    sources: Sources | None,
    existing: Iterable[Entity] = (),
) -> ResolvedSpecs:
    """Validate specs, in any order, against the sources and each other; log those skipped.

    A satellite may also reference an ``existing`` hub, unless a spec redefines that hub.
    ``sources`` can be None when no data will be loaded, which skips source validation.
    """
    sorted_specs = sorted(specs, key=lambda spec: spec.kind != HUB)
    name_counts = Counter(spec.name for spec in sorted_specs)
    existing_by_name = {
        entity.name: entity for entity in existing if entity.name not in name_counts
    }
    entities: dict[str, Entity] = {}
    skipped = {
        name: "the name is described twice"
        for name in name_counts
        if name_counts[name] > 1
    }
    for spec in sorted_specs:
        if spec.name not in skipped:
            try:
                entities[spec.name] = _create_entity(
                    spec, sources, existing_by_name | entities
                )
            except ValueError as error:
                skipped[spec.name] = str(error).removeprefix(f"{spec.name}: ")
    for name, reason in skipped.items():
        log.warning("skipped %s: %s", name, reason)
    return ResolvedSpecs(list(entities.values()), skipped)


def _create_entity(
    spec: EntitySpec, sources: Sources | None, entities: Mapping[str, Entity]
) -> Entity:
    if not NAME.fullmatch(spec.name):
        raise ValueError("a name may have only A-Z, 0-9 and '_'")
    if spec.kind not in (HUB, LINK, SATELLITE):
        raise ValueError(f"unknown type {spec.kind!r}")
    if sources is not None and spec.source not in sources:
        raise ValueError(f"unknown source {spec.source_table!r}")
    if not spec.columns:
        raise ValueError("no columns")
    if len(set(spec.columns)) < len(spec.columns):
        raise ValueError("a column is listed twice")
    _require_columns(spec, spec.columns, sources)
    if spec.kind != SATELLITE:
        factory = hub if spec.kind == HUB else link
        return factory(spec.name, spec.source, spec.business_keys, **spec.options)

    parent = entities.get(spec.parent_hub)
    if parent is None or parent.kind != HUB:
        raise ValueError(
            f"its parent {spec.parent_hub!r} is not a hub that can be built"
        )
    _require_columns(spec, parent.keys, sources)
    return satellite(spec.name, parent, spec.columns, spec.source, **spec.options)


def _require_columns(
    spec: EntitySpec, columns: Iterable[str], sources: Sources | None
) -> None:
    if sources is None:
        return
    # The landing timestamp is ingestion metadata, not a business column.
    available = {name.lower() for name in sources[spec.source].columns} - {LANDED_AT}
    if missing := [name for name in columns if name not in available]:
        raise ValueError(
            f"{spec.source} has no business column {', '.join(map(repr, missing))}"
        )


def _parse_json_spec(entry: Mapping[str, Any]) -> EntitySpec:
    meta = entry.get("meta") or {}
    columns = entry.get("columns") or []
    options = {
        name: meta[name]
        for name in ("tags", "target_lag", "source_system")
        if name in meta
    }
    documented = [column for column in columns if column and column.get("description")]
    options["column_descriptions"] = {
        c.get("name") or "": c["description"] for c in documented
    }
    options["description"] = entry.get("description") or ""
    options["not_null"] = _normalize_names(
        c for c in columns if c and "not_null" in c.get("tests", ())
    )
    return EntitySpec(
        entry.get("name") or "",
        meta.get("dv_type"),
        meta.get("source_table"),
        meta.get("parent_hub"),
        _normalize_names(columns),
        _normalize_names(
            column
            for column in columns
            if column and column.get("isBusinessKey") is True
        ),
        options,
    )


def _parse_row_spec(row: Mapping[str, Any]) -> EntitySpec:
    columns = row["entity_columns"] or []
    return EntitySpec(
        row["entity_name"],
        row["dv_type"],
        row["source_table"],
        row["parent_hub"],
        _normalize_names(columns),
        _normalize_names(
            column for column in columns if column and column["is_business_key"]
        ),
    )


def _normalize_names(columns: Iterable[Mapping[str, Any] | None]) -> tuple[str, ...]:
    """Return lowercase column names. A missing name becomes ``''``, which matches no column."""
    return tuple(((column or {}).get("name") or "").lower() for column in columns)
