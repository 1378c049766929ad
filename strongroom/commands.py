"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from importlib import import_module

from pyspark.sql import Column, DataFrame, SparkSession

from strongroom.plans import shop, specs
from strongroom.plans.entities import Entity, select
from strongroom.quality import checks, discovery, profiles
from strongroom.sinks.catalog import Schema
from strongroom.sinks.files import Files
from strongroom.sinks.tables import MissingTableError
from strongroom.sources import tables
from strongroom.sources.streams import read_stream
from strongroom.streaming import batches, freshness
from strongroom.streaming.loads import entity_writer
from strongroom.vault import catalog, maintenance, removals, reports, runs, staging
from strongroom.vault.store import Vault

JOB_PACKAGES = ("vault", "history", "marts", "matching", "quality", "streaming")


def check(spark: SparkSession, args: Namespace) -> None:
    """Describe and validate the sources, and count their missing business keys."""
    entities, sources = _resolve_entities_and_sources(spark, args)
    _print_report(profiles.describe_sources(sources), "table_name", "column_no")
    tables.check_sources(entities, sources)
    _print_report(
        checks.source_key_tests(sources, entities), "source_table", "column_name"
    )


def scan(spark: SparkSession, args: Namespace) -> None:
    """Propose hubs, links and satellites for the given sources as editable JSON specs."""
    print(
        json.dumps(
            discovery.propose_vault(_read_sources(spark, args, args.tables)), indent=2
        )
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all entities, or the selected ones, from their sources."""
    vault, entities, sources = _prepare_load(spark, args)
    before = vault.read_all(
        [entity for entity in entities if vault.status(entity.name)]
    )
    rebuilt = runs.run(
        vault, entities, sources, load_ts=args.load_ts, run_id=args.run_id
    )
    _print_report(
        reports.build_run_report(vault, before, rebuilt)
        .filter("rebuilt")
        .drop("rebuilt"),
        "entity",
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the entities that exceed their target lag."""
    vault, entities, sources = _prepare_load(spark, args)
    before = vault.read_all(
        [entity for entity in entities if vault.status(entity.name)]
    )
    rebuilt = runs.refresh(
        vault,
        entities,
        sources,
        now=args.now,
        lag=args.lag,
        full_refresh=args.full_refresh,
    )
    _print_report(
        reports.build_run_report(vault, before, rebuilt)
        .filter("rebuilt")
        .drop("rebuilt"),
        "entity",
    )


def deploy(spark: SparkSession, args: Namespace) -> None:
    """Create new entities, rebuild redefined ones, and apply changed settings in place."""
    vault, entities, sources = _prepare_load(spark, args)
    actions = runs.deploy(vault, entities, sources, args.now)
    _print_report(reports.build_deployment_report(vault, actions), "entity")


def stage(spark: SparkSession, args: Namespace) -> None:
    """Publish each source with its hash columns as a view in the schema <base>_staging."""
    vault, entities, sources = _prepare_load(spark, args)
    if args.source_schema:
        relations = {name: f"{args.source_schema}.{name}" for name in sources}
    else:
        relations = tables.get_folder_relations(
            Files(spark, args.sources).root, sources
        )
    schema = Schema(
        spark, f"{args.base}_staging", f"{vault.tables.location}/staging-views"
    )
    for view in staging.publish_views(schema, relations, entities, vault.algorithm):
        print(f"{schema.name}.{view}")


def append(spark: SparkSession, args: Namespace) -> None:
    """Run an insert-only load of the new rows in a landing time range."""
    vault, entities, sources = _prepare_load(spark, args)
    vault.append(
        entities,
        tables.filter_sources_by_landing_time(sources, args.since, args.before),
        args.load_ts,
    )
    _print_report(catalog.get_row_counts(vault, entities), "entity")


def follow(spark: SparkSession, args: Namespace) -> None:
    """Refresh due entities, reading only new files unless source files were changed or deleted."""
    vault, entities, _ = _prepare_load(spark, args)
    if args.every:
        freshness.start_refresh_stream(
            vault, entities, args.sources, args.every
        ).awaitTermination()
    else:
        freshness.refresh_due_entities(vault, entities, args.sources)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the files that have landed since the last run into the entities."""
    vault, entities, sources = _prepare_load(spark, args)
    writers = [
        entity_writer(
            vault,
            [entity for entity in entities if entity.source == name],
            read_stream(spark, args.sources, name, sources[name].schema),
        )
        for name in tables.get_source_names(entities)
    ]
    if args.every:
        for writer in writers:
            batches.start(writer, args.every)
        spark.streams.awaitAnyTermination()
    else:
        vault.each(batches.run_to_end, writers)


def test(spark: SparkSession, args: Namespace) -> None:
    """Run the currently declared data tests without loading. A missing table fails its tests."""
    vault = _open_vault(spark, args)
    stored = _require_entities(vault)
    if args.specs:
        declared = specs.resolve_specs(
            specs.specs_from_json(args.specs), None, stored
        ).entities
    else:
        declared = _shop_entities([*args.select, *(entity.name for entity in stored)])
    entities = select(
        {e.name: e for e in (*stored, *declared)}.values(), args.select, args.tag
    )
    results = checks.declared_tests(vault, entities)
    names = {entity.name for entity in entities}
    if args.integrity and (
        existing := [entity for entity in stored if entity.name in names]
    ):
        results = results.unionByName(checks.integrity_tests(vault, existing))
    results = spark.createDataFrame(results.toArrow())
    _print_report(results, "test_name")
    checks.assert_passed(results)


def list_entities(spark: SparkSession, args: Namespace) -> None:
    """List the stored entities with their last refresh and size."""
    _print_report(catalog.list_entities(_open_vault(spark, args), args.like), "entity")


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show a few rows of each stored entity."""
    preview_df = catalog.preview(*_open_vault_with_entities(spark, args), args.rows)
    _print_report(
        preview_df.select("entity", "row_no", "stored_row"), "entity", "row_no"
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """Show when each entity was rebuilt, appended to or found unchanged, latest first."""
    loads = catalog.get_refresh_history(_open_vault(spark, args))
    _print_report(loads, loads.refreshed_at.desc(), "entity", loads.load_no.desc())


def repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate stored entities, keeping the earliest load of each row."""
    _print_report(
        maintenance.repair_duplicates(*_open_vault_with_entities(spark, args)), "entity"
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the given IDs' data from all satellites and exclude it from future loads."""
    erasure_report = removals.erase(
        _open_vault(spark, args), spark.read.parquet(args.ids)
    )
    _print_report(erasure_report.groupBy("entity").sum("removed_rows"), "entity")


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back a landing time range of bad data from entities that were loaded insert-only."""
    vault, entities, sources = _prepare_load(spark, args)
    if not args.since or not args.before:
        raise ValueError("say which landings to withdraw, with --since and --before")
    loads = catalog.get_refresh_history(vault).filter(
        "action IN ('rebuilt', 'appended')"
    )
    loads = loads.filter(loads.entity.isin([entity.name for entity in entities]))
    load_times = [
        load_ts for (load_ts,) in loads.select("refreshed_at").distinct().collect()
    ]
    changes = removals.roll_back_landings(
        vault, entities, sources, args.since, args.before, load_times
    )
    _print_report(
        changes.groupBy("entity", "change_kind").count(), "entity", "change_kind"
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files left by repeated appends into fewer, larger files."""
    maintenance.compact(*_open_vault_with_entities(spark, args))


def rekey(spark: SparkSession, args: Namespace) -> None:
    """Copy the vault using a different hash algorithm, and map the old hashes to the new ones."""
    options = {
        "algorithm": args.to_algorithm,
        "buckets": args.buckets,
        "threads": args.threads,
    }
    target = Vault(spark, args.to_base, args.to_location, **options)
    key_map = maintenance.rekey(_open_vault(spark, args), target)
    if args.out:
        key_map.write.parquet(args.out)


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """Print the data folders no longer referenced by any table, for use by a retention job."""
    table_store = _open_vault(spark, args).tables
    for name in table_store.names():
        for folder in table_store.unused_folders(name):
            print(folder)


def list_jobs(_spark: SparkSession, _args: Namespace) -> None:
    """List the built-in shop jobs with a summary of each."""
    for name, function in _discover_jobs().items():
        print(f"{name:36} {function.__doc__.splitlines()[0]}")


def job(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in shop job, and show its result or write it as Parquet."""
    jobs = _discover_jobs()
    if args.name not in jobs:
        raise ValueError(f"unknown job {args.name!r}; the command 'jobs' lists them")
    if not args.sources:
        raise ValueError("a job needs --sources")
    vault = _open_vault(spark, args)
    job_params = inspect.signature(jobs[args.name]).parameters
    available_options = {"vault": vault, "algorithm": vault.algorithm}
    options = {
        name: value for name, value in available_options.items() if name in job_params
    }
    result = jobs[args.name](spark, args.sources, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


def _discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = {
        package: import_module(f"strongroom.{package}.jobs") for package in JOB_PACKAGES
    }
    return {
        f"{package}.{name}": function
        for package, module in modules.items()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_vault(spark: SparkSession, args: Namespace) -> Vault:
    options = {
        "algorithm": args.algorithm,
        "buckets": args.buckets,
        "threads": args.threads,
    }
    return Vault(spark, args.base, args.location, **options)


def _open_vault_with_entities(
    spark: SparkSession, args: Namespace
) -> tuple[Vault, list[Entity]]:
    """Open the vault and return it with the selected entities."""
    vault = _open_vault(spark, args)
    return vault, select(_require_entities(vault), args.select, args.tag)


def _require_entities(vault: Vault) -> list[Entity]:
    """Return the stored entities. Raise if there are none, as the location is likely mistyped."""
    if not (entities := vault.entities()):
        raise MissingTableError(f"{vault.tables.location} holds no entities")
    return entities


def _prepare_load(
    spark: SparkSession, args: Namespace
) -> tuple[Vault, list[Entity], tables.Sources]:
    vault = _open_vault(spark, args)
    return vault, *_resolve_entities_and_sources(spark, args, vault.entities())


def _resolve_entities_and_sources(
    spark: SparkSession, args: Namespace, stored_entities: Sequence[Entity] = ()
) -> tuple[list[Entity], tables.Sources]:
    """Return the entities selected from the shop model or a spec file, with their sources."""
    if args.specs:
        entity_specs = specs.specs_from_json(args.specs)
        available_sources = {}
        for name in {
            spec.source for spec in entity_specs if spec.source.isidentifier()
        }:
            # A spec whose source is missing is skipped during resolution, with that as the reason.
            with suppress(tables.SourceError):
                available_sources |= _read_sources(spark, args, [name])
        declared = specs.resolve_specs(
            entity_specs, available_sources, stored_entities
        ).entities
    else:
        declared = _shop_entities(args.select)
    entities = select(declared, args.select, args.tag)
    if not entities:
        raise ValueError(f"{args.specs} describes nothing that can be built")
    return entities, _read_sources(spark, args, tables.get_source_names(entities))


def _shop_entities(optional_names: Iterable[str]) -> list[Entity]:
    """Return the nine core shop entities plus any optional ones requested by name."""
    requested = {name.upper() for name in optional_names}
    return [
        *shop.ENTITIES,
        *(entity for entity in shop.OPTIONAL_ENTITIES if entity.name in requested),
    ]


def _read_sources(
    spark: SparkSession, args: Namespace, names: Iterable[str]
) -> dict[str, DataFrame]:
    if not args.sources and not args.source_schema:
        raise ValueError("say where the sources are, with --sources or --source-schema")
    if args.source_schema:
        return tables.read_catalog(spark, args.source_schema, names)
    return tables.read_folder(spark, args.sources, names)


def _print_report(report: DataFrame, *order_by: str | Column) -> None:
    """Collect and print a full report. Reports are small: one row per entity, test or load."""
    table = report.orderBy(*order_by).toArrow()
    report.sparkSession.createDataFrame(table, report.schema).show(
        len(table), truncate=False
    )
