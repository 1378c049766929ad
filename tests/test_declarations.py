"""Tests for declaring entities in code and in specs."""

import json
from dataclasses import replace

import pytest

from strongroom import Entity, hub, link, read_folder, satellite
from strongroom.plans import shop
from strongroom.plans.entities import select
from strongroom.plans.specs import resolve_specs, specs_from_json, specs_from_table
from strongroom.sources.tables import read_table
from strongroom.vault.jobs import described_entities


@pytest.mark.parametrize(
    "entity, columns",
    [
        (shop.HUB_STORE, "hk_h_hub_store store_key load_ts record_source"),
        (
            shop.LINK_ORDER_PRODUCT,
            "hk_l_link_order_product hk_h_order hk_h_product order_id product_id "
            "load_ts record_source",
        ),
        (
            shop.SAT_ORDER_DETAILS,
            "hk_h_hub_order hashdiff order_date total_price order_state load_ts record_source",
        ),
        (
            shop.OLDER_HUB,
            "hk_h_customers customer_id effective_ts dwh_valid_ts dss_record_source",
        ),
    ],
)
def test_column_layouts(entity, columns):
    assert entity.columns == tuple(columns.split())


@pytest.mark.parametrize(
    "declare, problem",
    [
        (lambda: hub("HUB A", "s", ["a"]), "a name may have only"),
        (lambda: hub("H", "s", []), "too few"),
        (lambda: link("L", "s", ["a"]), "too few"),
        (lambda: hub("H", "s", ["a", "A"]), "repeated columns"),
        (lambda: hub("H", "s", ["a`b"]), "column names"),
        (lambda: hub("H", "s", ["a"], not_null=["b"]), "unknown columns"),
        (lambda: hub("H", "s", ["a"], target_lag="daily"), "cannot read the lag"),
        (lambda: satellite("S", shop.HUB_ORDER, []), "needs a payload"),
        (lambda: satellite("S", shop.SAT_ORDER_DETAILS, ["a"]), "is a satellite"),
        (
            lambda: satellite("S", shop.HUB_ORDER, ["a"], further_sources=["t"]),
            "one source",
        ),
    ],
)
def test_invalid_declarations_are_rejected(declare, problem):
    with pytest.raises(ValueError, match=problem):
        declare()


def test_single_key_accessors_reject_composite_keys():
    with pytest.raises(ValueError, match="needs just one"):
        assert shop.HUB_LOCATION.key
    with pytest.raises(ValueError, match="just one other key"):
        shop.LINK_ORDER_LINE.partner_of("order_id")


def test_hub_keys_with_same_stem_get_separate_columns():
    assert list(link("L", "s", ["a_id", "a_key"]).hub_keys) == [
        "hk_h_a_id",
        "hk_h_a_key",
    ]


def test_entity_round_trips_through_json():
    for entity in (
        *shop.ENTITIES,
        shop.HUB_CUSTOMER_ALL_SOURCES,
        shop.LEGACY_SATELLITE,
    ):
        assert Entity(**json.loads(json.dumps(entity.to_dict()))) == entity


def test_definition_comparison_only_detects_changes_that_affect_rows():
    entity = shop.SAT_ORDER_DETAILS
    assert entity.builds_like(replace(entity, tags=("x",), target_lag="1 hour"))
    assert not entity.builds_like(replace(entity, payload=entity.payload[::-1]))


def test_selection_by_name_and_tag():
    selected = select(shop.ENTITIES, ["hub_store"], ["satellite"])
    assert set(selected) == {
        shop.HUB_STORE,
        shop.SAT_CUSTOMER_DETAILS,
        shop.SAT_ORDER_DETAILS,
    }
    assert "link" not in {
        entity.kind for entity in select(shop.ENTITIES, tags=["raw_vault"])
    }
    with pytest.raises(ValueError, match="HUB_SHOP"):
        select(shop.ENTITIES, ["HUB_SHOP"])


def test_invalid_specs_are_skipped_with_reasons(spark, odd_folder):
    specs = specs_from_table(read_table(spark, odd_folder, shop.ENTITY_SPECS))
    entities, skipped = resolve_specs(
        specs, read_folder(spark, odd_folder, shop.SOURCES)
    )
    assert {entity.name: entity.keys for entity in entities}["SAT_PLACE"] == (
        "country",
        "city",
    )
    assert skipped == {
        "hub_lower": "a name may have only A-Z, 0-9 and '_'",
        "HUB_LANDING": "raw_orders has no business column 'landed_at'",
        "HUB_TWICE": "a column is listed twice",
        "SAT_SALE": "its parent 'LINK_SALE' is not a hub that can be built",
        "SAT_STRANGER": "raw_products has no business column 'customer_id'",
        "HUB_NOWHERE": "unknown type None",
    }


def test_json_specs_produce_same_entities_as_code(spark, vault, odd_folder, tmp_path):
    def build_spec(entity):
        columns = [
            {"name": name.upper(), "isBusinessKey": name in entity.keys}
            | ({"tests": ["not_null"]} if name in entity.not_null else {})
            for name in entity.attributes
        ]
        meta = {
            "dv_type": entity.kind,
            "source_table": f"LAKE.LANDING.{entity.source.upper()}",
            "parent_hub": entity.parent,
        }
        return dict(
            name=entity.name, description=entity.description, columns=columns, meta=meta
        )

    path = tmp_path / "entities.json"
    path.write_text(
        json.dumps({"entities": [build_spec(entity) for entity in shop.ENTITIES]})
    )
    described_entities(spark, odd_folder, vault, str(path))
    assert set(vault.entities()) == set(shop.ENTITIES)


def test_specs_with_duplicate_names_are_skipped(spark, odd_folder, tmp_path):
    path = tmp_path / "entities.json"
    path.write_text(json.dumps({"entities": [{"name": "HUB_A"}, {"name": "HUB_A"}]}))
    assert resolve_specs(specs_from_json(path), {}) == (
        [],
        {"HUB_A": "the name is described twice"},
    )
    assert described_entities(spark, odd_folder, spec_file=str(path)).isEmpty()
