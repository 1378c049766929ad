"""Keep entities within their target lag while sources change and the vault is being read.

A refresh does the minimum work needed to match a full rebuild. It compares the current source
files with those the entity was built from:

- no changes: no data is read;
- only new files: just those files are read, and their new rows are appended;
- modified or deleted files: the entity is rebuilt, since rows may no longer exist in the source.

Concurrent readers are unaffected because stored files are never modified or deleted.
"""

from __future__ import annotations

import logging
import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strongroom.functions.times import parse_lag, utc
from strongroom.plans.entities import Entity
from strongroom.session import make_scratch_path
from strongroom.sources.tables import read_folder, read_table, get_source_names
from strongroom.streaming.batches import start
from strongroom.vault.runs import is_refresh_due
from strongroom.vault.store import Vault

log = logging.getLogger(__name__)

DURATION_SAFETY_FACTOR = 1.25

_MODIFIED_MILLIS_EXPR = "unix_millis(_metadata.file_modification_time)"


class FileSetFingerprint(NamedTuple):
    """Fingerprint of a source's files: file count, digest and latest modification time."""

    files: int
    digest: int
    newest: int


def refresh_due_entities(
    vault: Vault,
    entities: Sequence[Entity],
    folder: str,
    now: datetime | None = None,
    lookahead: timedelta = timedelta(0),
    on_failure: Callable[[Exception], None] | None = None,
    timer: Callable[[], float] = time.monotonic,
) -> list[Entity]:
    """Refresh and return the entities that are due, given that the next check is in ``lookahead``.

    An entity is due if a refresh starting at the next check would miss its target lag. Refresh
    duration is estimated as the longest so far plus a safety margin. A failing source does not block
    the others: once all have finished, its error is passed to ``on_failure`` if set, or raised.
    """
    now, failures = utc(now), []
    estimated_durations = {
        entity: _get_max_refresh_duration(vault, entity) * DURATION_SAFETY_FACTOR
        for entity in entities
    }
    # Checks do not overlap, so a long refresh of any entity delays the next check.
    next_check = now + max([lookahead, *estimated_durations.values()])
    due_entities = [
        entity
        for entity in entities
        if is_refresh_due(vault, entity, next_check + estimated_durations[entity])
    ]
    entities_by_source = defaultdict(list)
    for entity in due_entities:
        entities_by_source[entity.sources].append(entity)
        if next_check + estimated_durations[entity] > now + parse_lag(
            entity.target_lag
        ):
            log.warning(
                "refreshes take too long to keep the target lag of %s", entity.name
            )

    def refresh_group(group: list[Entity]) -> list[Entity]:
        start_time = timer()
        try:
            _refresh_source_entities(vault, group, folder, now)
        except Exception as failure:
            failure.add_note(
                f"while refreshing {', '.join(entity.name for entity in group)}"
            )
            failures.append(failure)
            return []
        _record_refresh_duration(
            vault, group[0], timedelta(seconds=timer() - start_time)
        )
        return group

    refreshed = {
        entity
        for group in vault.each(refresh_group, entities_by_source.values())
        for entity in group
    }
    for failure in failures:
        if not on_failure:
            raise failure
        on_failure(failure)
    return [entity for entity in due_entities if entity in refreshed]


def log_failure(failure: Exception) -> None:
    log.error(
        "a refresh failed, and will be tried again at the next check", exc_info=failure
    )


def start_refresh_stream(
    vault: Vault,
    entities: Sequence[Entity],
    folder: str,
    interval: timedelta = timedelta(hours=6),
    clock: Callable[[], datetime] = utc,
    after_check: Callable[[list[Entity]], None] = lambda refreshed: None,
    on_failure: Callable[[Exception], None] | None = log_failure,
    timer: Callable[[], float] = time.monotonic,
) -> StreamingQuery:
    """Start a query that calls :func:`refresh_due_entities` now and every ``interval`` until stopped."""
    if lag_violations := [
        entity.name for entity in entities if interval > parse_lag(entity.target_lag)
    ]:
        raise ValueError(
            f"checking every {interval} misses the target lag of {', '.join(lag_violations)}"
        )

    def run_check(_batch_df: DataFrame, _batch_id: int) -> None:
        after_check(
            refresh_due_entities(
                vault, entities, folder, clock(), interval, on_failure, timer
            )
        )

    ticks_df = (
        vault.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = ticks_df.writeStream.option(
        "checkpointLocation", make_scratch_path(vault.spark, "ticks")
    )
    return start(writer.foreachBatch(run_check), interval)


def _get_max_refresh_duration(vault: Vault, entity: Entity) -> timedelta:
    _, record = vault.tables.files.last_note(_durations_folder(vault, entity))
    return timedelta(seconds=record["seconds"] if record else 0)


def _record_refresh_duration(vault: Vault, entity: Entity, duration: timedelta) -> None:
    if duration > _get_max_refresh_duration(vault, entity):
        fs = vault.tables.files
        folder = _durations_folder(vault, entity)
        fs.add_note(
            folder, fs.last_note(folder)[0] + 1, {"seconds": duration.total_seconds()}
        )


def _durations_folder(vault: Vault, entity: Entity) -> str:
    return f"{vault.tables.location}/refresh-durations/{'+'.join(entity.sources)}"


def _refresh_source_entities(
    vault: Vault, entities: Sequence[Entity], folder: str, now: datetime
) -> None:
    """Refresh entities that share a source, loading those built from the same files together."""
    if entities[0].further_sources:
        # A new file can change which source takes precedence for an existing key.
        vault.rebuild(
            entities, read_folder(vault.spark, folder, get_source_names(entities)), now
        )
        return
    source_name = entities[0].source
    files_df = vault.spark.read.format("binaryFile").load(
        f"{folder}/{source_name}.parquet"
    )
    current_fingerprint = _fingerprint_files(files_df)
    # Files that land after the listing are picked up by the next refresh.
    source_df = read_table(vault.spark, folder, source_name).filter(
        f"{_MODIFIED_MILLIS_EXPR} <= {current_fingerprint.newest}"
    )

    entities_by_fingerprint = defaultdict(list)
    for entity in entities:
        entities_by_fingerprint[_get_stored_fingerprint(vault, entity)].append(entity)
    for stored_fingerprint, group in entities_by_fingerprint.items():
        if stored_fingerprint == current_fingerprint:
            vault.each(lambda entity: vault.mark_fresh(entity, now), group)
        elif stored_fingerprint and stored_fingerprint == _fingerprint_files(
            files_df.filter(f"{_MODIFIED_MILLIS_EXPR} <= {stored_fingerprint.newest}")
        ):
            new_df = source_df.filter(
                f"{_MODIFIED_MILLIS_EXPR} > {stored_fingerprint.newest}"
            )
            vault.append(
                group, {source_name: new_df}, now, source_files=current_fingerprint
            )
        else:
            vault.rebuild(
                group,
                {source_name: source_df},
                now,
                for_appends=True,
                source_files=current_fingerprint,
            )


def _get_stored_fingerprint(vault: Vault, entity: Entity) -> FileSetFingerprint | None:
    status = vault.status(entity.name)
    if vault.is_built_as(entity, status) and "source_files" in status.details:
        return FileSetFingerprint(*status.details["source_files"])
    return None


def _fingerprint_files(files_df: DataFrame) -> FileSetFingerprint:
    """Fingerprint a file listing. Only metadata is selected, so file contents are not read."""
    summary_df = files_df.selectExpr(
        "count(*)",
        f"zeroifnull(bit_xor(xxhash64(path, length, {_MODIFIED_MILLIS_EXPR})))",
        f"zeroifnull(max({_MODIFIED_MILLIS_EXPR}))",
    )
    return FileSetFingerprint(*summary_df.first())
