"""Definitions of hubs, links and satellites, and the naming conventions for their columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from strongroom.functions.times import parse_lag

HUB, LINK, SATELLITE = "hub", "link", "satellite"
HASHDIFF = "hashdiff"
DEFAULT_TARGET_LAG = "1 day"
NAME = re.compile(r"[A-Z0-9_]+")

# Default tags per entity kind, used unless the entity defines its own.
DEFAULT_TAGS = {
    HUB: ("hub", "raw_vault"),
    SATELLITE: ("satellite", "raw_vault"),
    LINK: (),
}


@dataclass(frozen=True)
class Entity:
    """A vault table definition. Create one with :func:`hub`, :func:`link` or :func:`satellite`.

    Attributes:
        name: Table name, in upper case.
        kind: ``hub``, ``link`` or ``satellite``.
        source: Raw table the entity is loaded from.
        keys: Business keys, in hashing order. A satellite inherits them from its parent.
        hash_key: Name of the hash key column.
        payload: Descriptive columns of a satellite, in hashing order.
        parent: Name of a satellite's parent hub or link.
        further_sources: Additional source tables for a hub or link, in order of precedence.
        record_source: Record source value written to each row. Defaults to the source name.
        time_columns: Columns populated with the load timestamp.
        source_column: Column populated with the record source.
        tags: Labels used to select the entity for a run.
        not_null: Columns that have a not-null test.
        target_lag: Maximum time the table may lag behind its source.
        description: Table description shown in the catalog.
        column_descriptions: ``(column, description)`` pairs, or an equivalent mapping.
        source_system: Upstream system that provides the source table.
    """

    name: str
    kind: str
    source: str
    keys: tuple[str, ...]
    hash_key: str
    payload: tuple[str, ...] = ()
    parent: str | None = None
    further_sources: tuple[str, ...] = ()
    record_source: str | None = None
    time_columns: tuple[str, ...] = ("load_ts",)
    source_column: str = "record_source"
    tags: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    target_lag: str = DEFAULT_TARGET_LAG
    description: str = ""
    column_descriptions: tuple[tuple[str, str], ...] = ()
    source_system: str = ""

    def __post_init__(self) -> None:
        descriptions = {
            name.lower(): text for name, text in dict(self.column_descriptions).items()
        }
        object.__setattr__(self, "column_descriptions", sorted(descriptions.items()))
        for field, value in vars(self).items():
            if isinstance(value, list):
                object.__setattr__(self, field, tuple(value))
        parse_lag(self.target_lag)
        error = self._problem()
        if error:
            raise ValueError(f"{self.name}: {error}")

    def _problem(self) -> str | None:
        columns = self.columns
        if not NAME.fullmatch(self.name):
            return "a name may have only A-Z, 0-9 and '_'"
        if self.kind not in DEFAULT_TAGS:
            return f"unknown kind {self.kind!r}"
        if len(self.keys) < (2 if self.kind == LINK else 1):
            return f"too few business keys for a {self.kind}"
        if bool(self.payload) != (self.kind == SATELLITE):
            return "a satellite needs a payload, and only a satellite can have one"
        if self.further_sources and self.kind == SATELLITE:
            return "a satellite describes one source"
        if invalid := [
            name for name in (*columns, *self.keys) if not re.fullmatch(r"\w+", name)
        ]:
            return f"column names may have only letters, digits and '_': {invalid}"
        if duplicates := sorted({name for name in columns if columns.count(name) > 1}):
            return f"repeated columns: {duplicates}"
        if unknown := [name for name in self.not_null if name not in columns]:
            return f"not-null tests on unknown columns: {unknown}"
        if unknown := [
            name for name, _ in self.column_descriptions if name not in columns
        ]:
            return f"descriptions of unknown columns: {unknown}"
        return None

    @property
    def sources(self) -> tuple[str, ...]:
        """All source tables, in order of precedence."""
        return (self.source, *self.further_sources)

    @property
    def key(self) -> str:
        """The single business key, for jobs that do not support composite keys."""
        if len(self.keys) > 1:
            raise ValueError(
                f"{self.name} has the keys {self.keys}, but this job needs just one"
            )
        return self.keys[0]

    @property
    def inputs(self) -> tuple[str, ...]:
        """The source columns the entity reads."""
        return tuple(dict.fromkeys(self.keys + self.payload))

    @property
    def attributes(self) -> tuple[str, ...]:
        """The source columns stored in the table."""
        return self.payload or self.keys

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that uniquely identify a stored row."""
        return (self.hash_key, HASHDIFF) if self.payload else (self.hash_key,)

    @property
    def hub_keys(self) -> dict[str, str]:
        """Mapping of a link's hub hash key columns to their business keys."""
        if self.kind != LINK:
            return {}
        stems = [re.sub(r"_(id|key)$", "", key) for key in self.keys]
        if len(set(stems)) < len(stems):
            stems = list(self.keys)
        return {f"hk_h_{stem}": key for stem, key in zip(stems, self.keys)}

    @property
    def hashes(self) -> dict[str, tuple[str, ...]]:
        """Mapping of each hash column to the source columns it is computed from."""
        hashes = {self.hash_key: self.keys}
        hashes.update({column: (key,) for column, key in self.hub_keys.items()})
        if self.payload:
            hashes[HASHDIFF] = self.payload
        return hashes

    @property
    def technical_columns(self) -> tuple[str, ...]:
        """The metadata columns added at load time, which must not exist in the source."""
        return (*self.time_columns, self.source_column)

    @property
    def columns(self) -> tuple[str, ...]:
        """The table's columns, in order."""
        return (*self.hashes, *self.attributes, *self.technical_columns)

    def partner_of(self, key: str) -> str:
        """Return the other business key of a two-way link."""
        if len(self.keys) != 2 or key not in self.keys:
            raise ValueError(f"{self.name} does not link {key} to just one other key")
        return self.keys[1 - self.keys.index(key)]

    def origin(self, source: str | None = None) -> str:
        """Return the record source value for ``source``, which defaults to the primary source."""
        if source in (None, self.source):
            return self.record_source or self.source.upper()
        return source.upper()

    def builds_like(self, other: Entity) -> bool:
        """Return whether both definitions produce the same rows, ignoring tags, tests and lag."""
        return all(
            getattr(self, attr) == getattr(other, attr)
            for attr in ("columns", "hashes", "sources", "record_source")
        )

    def to_dict(self) -> dict[str, Any]:
        """Return a JSON-serializable dict that can be restored with ``Entity(**values)``."""
        return asdict(self)


def hub(name: str, source: str, keys: Sequence[str], **options: Any) -> Entity:
    """Define a hub: one row per business key. ``options`` are fields of :class:`Entity`."""
    return _create_entity(
        HUB, name, source, keys, {"hash_key": f"hk_h_{name.lower()}", **options}
    )


def link(name: str, source: str, keys: Sequence[str], **options: Any) -> Entity:
    """Define a link: one row per distinct combination of business keys in the source."""
    return _create_entity(
        LINK, name, source, keys, {"hash_key": f"hk_l_{name.lower()}", **options}
    )


def satellite(
    name: str,
    parent: Entity,
    payload: Sequence[str],
    source: str | None = None,
    **options: Any,
) -> Entity:
    """Define a satellite: one row per parent key and distinct payload."""
    if parent.kind == SATELLITE:
        raise ValueError(f"{name}: its parent {parent.name} is a satellite")
    defaults = {
        "hash_key": parent.hash_key,
        "parent": parent.name,
        "payload": _normalize_names(payload),
    }
    return _create_entity(
        SATELLITE, name, source or parent.source, parent.keys, {**defaults, **options}
    )


def with_placeholder_documentation(
    entity: Entity, source_system: str = "UNKNOWN"
) -> Entity:
    """Return a copy with placeholder descriptions for the table and its attribute columns."""
    return replace(
        entity,
        description=f"{entity.kind.capitalize()} for {entity.name}",
        column_descriptions={
            name: f"{name.upper()} column" for name in entity.attributes
        },
        source_system=source_system,
    )


def select(
    entities: Iterable[Entity], names: Sequence[str] = (), tags: Sequence[str] = ()
) -> list[Entity]:
    """Return the entities matching any of the names or tags, or all if neither is given.

    An unmatched name or tag raises ValueError, so a typo cannot look like a successful run.
    """
    entities = list(entities)
    if not names and not tags:
        return entities
    requested = {name.upper() for name in names}
    unknown = sorted(requested - {entity.name for entity in entities})
    unknown += sorted(set(tags) - {tag for entity in entities for tag in entity.tags})
    if unknown:
        raise ValueError(f"no entity has the name or tag {', '.join(unknown)}")
    return [
        entity
        for entity in entities
        if entity.name in requested or set(tags) & set(entity.tags)
    ]


def get_referenced_hubs(
    entity: Entity, candidates: Iterable[Entity]
) -> dict[str, Entity]:
    """Map each foreign hash key column of a link or satellite to the candidate it references."""
    if entity.kind == SATELLITE:
        return {
            entity.hash_key: other
            for other in candidates
            if other.name == entity.parent
        }
    hubs = {other.keys: other for other in candidates if other.kind == HUB}
    return {
        column: hubs[(key,)]
        for column, key in entity.hub_keys.items()
        if (key,) in hubs
    }


def _create_entity(
    kind: str, name: str, source: str, keys: Sequence[str], options: dict[str, Any]
) -> Entity:
    options = {"tags": DEFAULT_TAGS[kind], **options}
    options["not_null"] = _normalize_names(options.get("not_null", ()))
    options["further_sources"] = _normalize_names(options.get("further_sources", ()))
    return Entity(name.upper(), kind, source.lower(), _normalize_names(keys), **options)


def _normalize_names(names: Sequence[str]) -> tuple[str, ...]:
    if isinstance(names, str):
        raise TypeError(f"expected a list of names, got the string {names!r}")
    return tuple(name.lower() for name in names)
