"""End-to-end CLI tests covering arguments, stored tables and exit codes."""

import json
import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from pathlib import Path
from urllib.parse import urlparse

import pytest

from strongroom import Vault, read_folder
from strongroom.cli import main
from strongroom.plans import shop
from strongroom.session import make_unique_name
from strongroom.vault import sql
from tests.helpers import (
    assert_matches_sql,
    day,
    write_source_file,
    digest,
    source,
    values,
)

HUB = shop.HUB_CUSTOMER


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr("strongroom.cli.build_session", lambda: spark)


@pytest.fixture
def cli(vault, capsys):
    """Provide a function that runs a vault command, checks its exit code and returns stdout."""

    def run_command(command_line, status=0):
        vault_args = ["--base", vault.base, "--location", vault.tables.location]
        assert main([*command_line.split(), *vault_args]) == status
        return capsys.readouterr().out

    return run_command


def test_run_test_and_inspection_commands(cli, vault, odd_folder):
    assert "LINK_ORDER_PRODUCT" in cli(
        f"run --sources {odd_folder} --load-ts 2024-01-01"
    )
    assert set(vault.entities()) == set(shop.ENTITIES)
    assert cli("test").count("PASS") == 7
    assert cli("list --like sat%").count("satellite") == 2
    assert cli("preview --select HUB_STORE --rows 3").count("hk_h_hub_store") == 3
    assert cli("history").count("rebuilt") == 9
    assert cli("unused-folders") == ""
    cli("compact --tag satellite")
    assert len(cli("unused-folders").splitlines()) == 2


def test_failed_data_test_exits_with_code_one(cli, vault, odd_folder):
    cli(f"run --sources {odd_folder} --select hub_customer")
    vault.tables.append(HUB.name, vault.read(HUB))
    assert "FAIL" in cli("test --integrity", status=1)
    cli("repair")
    cli("test --integrity --select hub_customer")
    vault.store(HUB, vault.read(HUB).replace(1, None))
    assert "FAIL" in cli("test", status=1)


@pytest.mark.parametrize(
    "line",
    [
        "test",
        "run",
        "run --sources {}/x",
        "run --sources {} --tag x",
        "job x --sources {}",
    ],
)
def test_invalid_command_exits_with_code_two(cli, vault, odd_folder, line):
    cli(line.format(odd_folder), status=2)
    assert vault.entities() == []


def test_refresh_respects_now_and_lag_options(cli, odd_folder):
    refresh = f"refresh --sources {odd_folder} --select HUB_LOCATION --now"
    assert "HUB_LOCATION" in cli(f"{refresh} 2024-01-01T00:00")
    assert "HUB_LOCATION" not in cli(f"{refresh} 2024-01-01T06:00")
    assert "HUB_LOCATION" in cli(f"{refresh} 2024-01-01T06:00 --lag 6hours")
    assert "HUB_LOCATION" in cli(f"{refresh} 2024-01-01T06:00 --full-refresh")


def test_append_filters_by_landing_window(cli, vault, tmp_path):
    write_source_file(
        tmp_path,
        shop.CUSTOMERS,
        [{"customer_id": n, "landed_at": day(n)} for n in (1, 2, 3)],
    )
    cli(
        f"append --sources {tmp_path} --select HUB_CUSTOMER --since 2024-01-02 --before 2024-01-03"
    )
    assert values(vault.read(HUB), "customer_id") == [2]


@pytest.mark.parametrize("command", ["stream", "follow"])
def test_incremental_commands_build_entities(cli, vault, odd_folder, command):
    cli(f"{command} --sources {odd_folder} --tag hub")
    assert_matches_sql(vault.read(shop.HUB_STORE), sql.HUB_STORE, odd_folder)
    assert_matches_sql(vault.read(shop.HUB_SUPPLIER), sql.HUB_SUPPLIER, odd_folder)


@pytest.mark.parametrize("command", ["stream", "follow"])
def test_command_with_interval_runs_until_stopped(spark, cli, vault, tmp_path, command):
    write_source_file(tmp_path, shop.CUSTOMERS, [{"customer_id": 1}])
    spark.streams.resetTerminated()
    command_line = f"{command} --sources {tmp_path} --select {HUB.name} --every 1hour"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(cli, command_line)
        deadline = time.monotonic() + 60
        try:
            while not any(query.lastProgress for query in spark.streams.active):
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
    assert values(vault.read(HUB), "customer_id") == [1]


def test_run_builds_specs_from_catalog_sources(spark, cli, vault, odd_folder, tmp_path):
    table = make_unique_name("orders")
    read_folder(spark, odd_folder, [shop.ORDERS])[shop.ORDERS].write.saveAsTable(table)
    specs = [
        {
            "name": name,
            "columns": [{"name": "ORDER_STATE", "isBusinessKey": True}],
            "meta": {"dv_type": "hub", "source_table": source},
        }
        for name, source in [("HUB_STATE", table), ("HUB_LOST", "missing")]
    ]
    (tmp_path / "specs.json").write_text(json.dumps({"entities": specs}))
    cli(f"run --source-schema default --specs {tmp_path}/specs.json")
    assert [entity.name for entity in vault.entities()] == ["HUB_STATE"]


def test_rekey_writes_a_second_vault(spark, cli, tmp_path):
    write_source_file(tmp_path, shop.CUSTOMERS, [{"customer_id": 1}])
    cli(f"run --sources {tmp_path} --select HUB_CUSTOMER")
    cli(f"rekey --to-base second --out {tmp_path}/map")
    new_keys = [digest(1, algorithm="sha256")]
    assert values(Vault(spark, "second").read(HUB), HUB.hash_key) == new_keys
    assert values(spark.read.parquet(f"{tmp_path}/map"), "new_hash_key") == new_keys


def test_job_loads_vault_and_writes_result(spark, cli, vault, odd_folder, tmp_path):
    cli(f"job vault.older_setup --sources {odd_folder} --out {tmp_path}/result")
    assert vault.entities() == [shop.LEGACY_HUB, shop.LEGACY_SATELLITE]
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), sql.OLDER_SETUP_COUNTS, odd_folder
    )


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions["vault.hub_customer"]
        == "Each customer id once, with its hash key."
    )


def test_check_sources_reports_columns_and_missing_keys(odd_folder, capsys):
    assert main(["check-sources", "--sources", odd_folder]) == 0
    report = capsys.readouterr().out
    assert "decimal(12,2)" in report and report.count("FAIL") == 7


def test_history_lists_every_load(cli, vault, odd_folder):
    cli(f"run --sources {odd_folder} --select {HUB.name}")
    log_dir = Path(urlparse(vault.tables.notes_folder(HUB.name)).path)
    first_commit = asdict(vault.tables.state(HUB.name))
    for version in range(2, 1_002):
        (log_dir / f"{version:010d}.json").write_text(
            json.dumps(first_commit | {"number": version})
        )
    assert cli("history").count("rebuilt") == 1_001


def test_job_hash_keys_match_vault_hash_keys(spark, cli, vault, tmp_path):
    versions = [{"customer_id": 1, "city": city} for city in (None, "")]
    write_source_file(tmp_path, shop.CUSTOMERS, versions)
    legacy = source(spark, shop.CUSTOMERS, versions).withColumnRenamed(
        "customer_email", "email"
    )
    legacy.write.parquet(f"{tmp_path}/{shop.LEGACY_CUSTOMERS}.parquet")
    write_source_file(tmp_path, shop.PRODUCTS, [{"product_id": 3, "supplier_id": 4}])
    order_line = {"order_id": 2, "customer_id": 1, "product_id": 3}
    write_source_file(
        tmp_path, shop.ORDERS, [order_line | {"store_key": key} for key in "sS"]
    )
    cli(f"run --sources {tmp_path} --algorithm SHA256")
    cli(f"run --sources {tmp_path} --select LINK_PRODUCT_SUPPLIER")
    stored_keys = {
        key for e, df in vault.read_all().items() for key in values(df, e.hash_key)
    }
    for job in (
        "vault.staged_orders",
        "marts.current_customers",
        "marts.customers_as_of_orders",
        "history.customer_history",
        "history.order_customer_periods",
        "history.product_supplier_periods",
        "history.product_offers",
        "quality.customer_collisions",
        "quality.customer_source_comparison",
        "quality.store_key_variants",
        "quality.dominant_order_keys",
    ):
        cli(f"job {job} --sources {tmp_path} --out {tmp_path}/{job}")
        rows = [
            row.asDict() for row in spark.read.parquet(f"{tmp_path}/{job}").collect()
        ]
        keys = {
            row[name] for row in rows for name in row if re.match("hk_|hash_key", name)
        }
        assert keys and keys <= stored_keys, job


def test_data_tests_and_satellites_can_be_declared_after_load(cli, vault, tmp_path):
    def write_specs(**column_options):
        meta = {
            "dv_type": "satellite",
            "source_table": shop.CUSTOMERS,
            "parent_hub": HUB.name,
        }
        satellite = {
            "name": "SAT_CITY",
            "columns": [{"name": "CITY", **column_options}],
            "meta": meta,
        }
        (tmp_path / "specs.json").write_text(json.dumps({"entities": [satellite]}))
        return f"--specs {tmp_path}/specs.json"

    write_source_file(tmp_path, shop.CUSTOMERS, [{"customer_id": 1}])
    cli(f"run --sources {tmp_path} --select {HUB.name}")
    assert cli("test", status=1).count("ERROR") == 6
    assert "created" in cli(f"deploy --sources {tmp_path} {write_specs()}")
    assert vault.tables.state(HUB.name).number == 1
    cli(f"test {write_specs()}")
    assert "not_null_SAT_CITY_CITY" in cli(
        f"test {write_specs(tests=['not_null'])}", status=1
    )


def test_scan_generates_buildable_specs(cli, vault, odd_folder, tmp_path, capsys):
    assert main(["scan", shop.CUSTOMERS, "--sources", odd_folder]) == 0
    (tmp_path / "specs.json").write_text(capsys.readouterr().out)
    cli(f"run --sources {odd_folder} --specs {tmp_path}/specs.json")
    assert [entity.name for entity in vault.entities()] == [
        HUB.name,
        "SAT_CUSTOMER_RAW_CUSTOMERS",
    ]


def test_stage_withdraw_and_erase_commands(spark, cli, vault, tmp_path):
    write_source_file(
        tmp_path,
        shop.CUSTOMERS,
        [{"customer_id": n, "landed_at": day(n)} for n in (1, 2, 3)],
    )
    customer_args = f"--sources {tmp_path} --select {HUB.name} SAT_CUSTOMER_DETAILS"
    assert spark.newSession().table(cli(f"stage {customer_args}").strip()).count() == 3
    cli(f"append {customer_args}")
    assert "removed" in cli(
        f"withdraw {customer_args} --since 2024-01-02 --before 2024-01-03"
    )
    spark.range(3, 5).toDF("customer_id").write.parquet(f"{tmp_path}/ids")
    cli(f"erase --ids {tmp_path}/ids")
    assert values(vault.read(HUB), "customer_id") == [1, 3]
    assert values(vault.read(shop.SAT_CUSTOMER_DETAILS), HUB.hash_key) == [digest(1)]
