"""Orchestrate vault builds: selective and resumable runs, scheduled refreshes and deployments."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from strongroom.functions.times import parse_lag, utc
from strongroom.plans.entities import Entity, select
from strongroom.plans.specs import ResolvedSpecs, resolve_specs, specs_from_json
from strongroom.sources.tables import (
    Sources,
    check_sources,
    filter_sources_by_landing_time,
    build_load_windows,
    read_folder,
    get_source_names,
)
from strongroom.vault.store import DefinitionMismatchError, Vault


def build_vault(
    spark: SparkSession,
    source_dir: str,
    entities: Sequence[Entity],
    vault: Vault | None = None,
    load_ts: datetime | None = None,
    *,
    for_appends: bool = False,
) -> Vault:
    """Build the entities from the sources in ``source_dir``, in ``vault`` or a new scratch vault.

    ``for_appends`` buckets the tables up front, which avoids a rewrite on their first append.
    """
    vault = vault or Vault.scratch(spark)
    sources = read_folder(spark, source_dir, get_source_names(entities))
    vault.rebuild(entities, sources, load_ts, for_appends=for_appends)
    return vault


def run(
    vault: Vault,
    entities: Sequence[Entity],
    sources: Sources,
    *,
    names: Sequence[str] = (),
    tags: Sequence[str] = (),
    load_ts: datetime | None = None,
    run_id: str | None = None,
) -> list[Entity]:
    """Rebuild the entities matching any name or tag (all by default) and return those rebuilt.

    A ``run_id`` makes the run resumable. Each table records the ID in the same commit as its new
    rows, and a later call with that ID builds only the tables that have not recorded it.
    """
    selected = select(entities, names, tags)
    if run_id is None:
        vault.rebuild(selected, sources, load_ts)
        return selected
    pending = [
        entity for entity in selected if not _is_finished_in_run(run_id, vault, entity)
    ]
    vault.rebuild(
        pending, sources, load_ts, run_id=run_id, attempt=_record_attempt(vault, run_id)
    )
    return pending


def refresh(
    vault: Vault,
    entities: Sequence[Entity],
    sources: Sources,
    *,
    names: Sequence[str] = (),
    tags: Sequence[str] = (),
    now: datetime | None = None,
    lag: timedelta | None = None,
    full_refresh: bool = False,
) -> list[Entity]:
    """Rebuild and return the selected entities that are due for a refresh. Call this on a schedule.

    An entity is due if it is missing, if its definition changed, or if its last refresh is at
    least ``lag`` old (by default, its target lag). ``full_refresh`` forces a rebuild, which
    discards the entity's existing rows and their metadata.
    """
    now = utc(now)
    due_entities = [
        entity
        for entity in select(entities, names, tags)
        if full_refresh or is_refresh_due(vault, entity, now, lag)
    ]
    vault.rebuild(due_entities, sources, now)
    return due_entities


def deploy(
    vault: Vault,
    entities: Sequence[Entity],
    sources: Sources,
    now: datetime | None = None,
) -> dict[Entity, str]:
    """Apply the entity definitions with minimal changes and return the action taken for each.

    An entity is ``created`` if it is new, ``rebuilt`` if the definition of its rows changed,
    ``altered`` in place if only tags, tests, lag or documentation changed, or ``unchanged``. Stored
    entities not in ``entities`` are retained. Nothing changes if any definition is invalid.
    """
    declared = {entity.name: entity for entity in entities}
    if len(declared) < len(entities):
        raise DefinitionMismatchError("a name is declared twice")
    check_sources(entities, sources)
    merged_entities = {entity.name: entity for entity in vault.entities()} | declared
    for child in merged_entities.values():
        if child.parent and {child.name, child.parent} & declared.keys():
            parent = merged_entities.get(child.parent)
            if not parent or parent.keys != child.keys:
                raise DefinitionMismatchError(
                    f"{child.name} needs {child.parent} with keys {child.keys}"
                )

    def plan_action(entity: Entity) -> str:
        if not (status := vault.status(entity.name)):
            return "created"
        if not vault.is_built_as(entity, status):
            return "rebuilt"
        return "unchanged" if status.entity == entity else "altered"

    actions = {entity: plan_action(entity) for entity in entities}
    vault.rebuild(
        [e for e in entities if actions[e] in ("created", "rebuilt")], sources, now
    )
    vault.each(
        vault.redeclare, [entity for entity in entities if actions[entity] == "altered"]
    )
    return actions


def extend(
    vault: Vault, spec_file: str, sources: Sources, load_ts: datetime | None = None
) -> ResolvedSpecs:
    """Deploy additional entities from a JSON spec file. Satellites may reference existing hubs."""
    resolved = resolve_specs(specs_from_json(spec_file), sources, vault.entities())
    deploy(vault, resolved.entities, sources, load_ts)
    return resolved


def is_refresh_due(
    vault: Vault, entity: Entity, as_of: datetime, lag: timedelta | None = None
) -> bool:
    """Return whether the entity needs a refresh as of the given time."""
    status = vault.status(entity.name)
    if not vault.is_built_as(entity, status):
        return True
    return as_of - status.refreshed_at >= (
        parse_lag(entity.target_lag) if lag is None else lag
    )


def split_backfill_loads(
    sources: Sources, load_times: Sequence[datetime]
) -> dict[datetime, Sources]:
    """Split sources into backfill batches, assigning each row to the first load after it landed.

    Each batch has only the rows that landed since the previous load. The last batch takes all
    remaining rows.
    """
    sorted_times = sorted(load_times)
    windows = build_load_windows(sorted_times[:-1])
    return {
        load_ts: filter_sources_by_landing_time(sources, *window)
        for load_ts, window in zip(sorted_times, windows)
    }


def _is_finished_in_run(run_id: str, vault: Vault, entity: Entity) -> bool:
    status = vault.status(entity.name)
    return vault.is_built_as(entity, status) and status.details.get("run_id") == run_id


def _record_attempt(vault: Vault, run_id: str) -> int:
    """Record a new attempt of the run and return its attempt number."""
    if not re.fullmatch(r"\w[\w.-]*", run_id, re.ASCII):
        raise ValueError(
            f"{run_id!r} cannot name a run; use letters, digits, '_', '.' and '-'"
        )
    files = vault.tables.files
    attempts_dir = f"{vault.tables.location}/run-attempts/{run_id}"
    attempt = files.last_note(attempts_dir)[0] + 1
    files.add_note(attempts_dir, attempt, {"started_at": utc().isoformat()})
    return attempt
