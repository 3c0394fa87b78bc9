"""Tests for configurable validation rules, column tests, and dataset contracts."""

from datetime import timedelta

import pytest

from feedlake.quality import dataset_contracts, duplicates, rules, suite
from feedlake.quality.column_tests import run_column_tests
from feedlake.quality.contract_config import (
    ContractConfigError,
    load_contracts,
    split_pin,
)
from feedlake.quality.reports import ChecksFailed
from feedlake.session import create_local_df, scoped_settings
from feedlake.storage.scratch import stage
from tests.building import (
    FIXED_NOW,
    make_event,
    get_physical_plan,
    collect_sorted_rows,
    make_paged_source,
    get_scan_ancestors,
)

CONFIG_TEMPLATE = """
[pins]
{pins}
[tables]
items = "id BIGINT, code STRING, price DOUBLE"
[contracts."items@2"]
table = "items"
key = "id"
rules = [
    {{ kind = "unique", column = "code" }},
    {{ kind = "range", column = "price", at_most = 10 }},
]
[contracts."later@1"]
table = "items"
key = "id"
rules = [{{ kind = "not_null", column = "id" }}]
"""


def load_config_with_pins(tmp_path, pins):
    path = tmp_path / "contracts.toml"
    path.write_text(CONFIG_TEMPLATE.format(pins=pins))
    return load_contracts(path)


def test_max_age_and_required_keys_are_configurable(spark):
    custom_rules = rules.ValidationRules(
        FIXED_NOW, timedelta(days=7), required_keys=["value", "unit"]
    )
    page = [
        ("on the limit", "2026-07-08T12:00:00Z", '{"value": null, "unit": null}'),
        ("old", "2026-07-08T11:59:59.999999Z", '{"value": 1, "unit": "kg"}'),
        ("future", "2030-01-01", '{"value": 1, "ctx": {"unit": "kg"}}'),
    ]
    failures_df = rules.get_first_failures(
        make_paged_source(spark, shop=[page]).records, custom_rules
    )
    assert collect_sorted_rows(failures_df, "failed_rule", "failure_message") == [
        ("freshness", "stale events beyond 7 days: old"),
        ("required_fields", "missing required payload fields for: future"),
    ]


def test_suite_lists_violations_in_page_order_and_sorts_duplicate_ids(spark):
    page = [
        make_event("z", None),
        make_event("b"),
        make_event("a", None),
        make_event("b"),
        make_event("z"),
        make_event(" "),
    ]
    result_df = suite.run_page_suite(
        make_paged_source(spark, shop=[page]).records, rules.ValidationRules(FIXED_NOW)
    )
    assert collect_sorted_rows(
        result_df, "rule_name", "passed", "offenders", "message"
    ) == [
        ("freshness", True, 0, "events are within freshness window"),
        ("required_fields", False, 2, "missing required payload fields for: z, a"),
        ("schema", False, 1, "event_id must be non-empty"),
        ("uniqueness", False, 2, "duplicate event_id values: b, z"),
    ]


def test_column_tests_count_null_rows_and_duplicate_values(spark):
    df = create_local_df(spark, zip(["a", "a", "a", "A", None, None]), "code STRING")
    result_df = run_column_tests(df, "items", unique="code", not_null=["code"])
    assert collect_sorted_rows(result_df) == [
        ("items", "code", "not_null", 6, 2, False),
        ("items", "code", "unique", 6, 1, False),
    ]


def test_default_config_pins_orders_then_customers():
    pinned_versions = [
        (contract.name, contract.version) for contract in load_contracts().contracts
    ]
    assert pinned_versions == [("orders", "1.0"), ("customers", "1.0")]


def test_split_pin_uses_last_at_sign_and_trims_whitespace():
    assert split_pin(" team@orders @ 1.0 ") == ("team@orders", "1.0")


@pytest.mark.parametrize(
    ("pins", "complaint"),
    [
        ('items = "items"', "name@version"),
        ('items = " @2"', "name@version"),
        ('items = "items@ "', "name@version"),
        ("items = 2", "name@version"),
        ('goods = "items@2"', "another contract"),
        ('items = "items@3"', "not fully defined"),
        ("", r"needs a \[pins\] table"),
    ],
)
def test_invalid_pins_are_rejected(tmp_path, pins, complaint):
    with pytest.raises(ContractConfigError, match=complaint):
        load_config_with_pins(tmp_path, pins)


def test_failed_contract_fails_job_and_skips_remaining_contracts(location, tmp_path):
    (tmp_path / "items.csv").write_text(
        'id,code,price\n1,"a\n",10\n2,"a\n",\n3,,11\n4,,2\n'
    )
    config = load_config_with_pins(tmp_path, 'items = "items@2"\nlater = "later@1"')
    tables = dataset_contracts.read_datasets(config, location)
    report = dataset_contracts.check_contracts(config, tables)
    assert collect_sorted_rows(report.results) == [
        ("items", "2", "range", 4, 1, "failed"),
        ("items", "2", "unique", 4, 2, "failed"),
        ("later", "1", "not_null", None, None, "skipped"),
    ]
    with pytest.raises(ChecksFailed, match="items.range, items.unique"):
        report.raise_if_failed()
    violations_df = dataset_contracts.write_violations(
        config, tables, location / "violations"
    )
    actual = collect_sorted_rows(violations_df, "rule_name", "row_key")
    assert actual == [("range", 3), ("unique", 1), ("unique", 2)]


def test_unique_keys_are_filtered_out_before_shuffle(spark, at_scale):
    source = make_paged_source(
        spark, shop=[[make_event("a"), make_event("a"), make_event("b")]]
    )
    records_df = stage(source.records, "records")
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        for result_df in (
            duplicates.find_duplicate_keys(records_df, ["event_id", "page_no"]),
            duplicates.find_duplicate_event_ids(records_df, records_df),
        ):
            scan_ancestors = get_scan_ancestors(
                get_physical_plan(result_df), "/records-"
            )
            pre_shuffle_plans = [
                " ".join(nodes).partition("Exchange")[0] for nodes in scan_ancestors
            ]
            assert scan_ancestors and all(
                "BroadcastHashJoin [block" in plan for plan in pre_shuffle_plans
            )
            assert collect_sorted_rows(result_df, "event_id") == [("a",)]


def test_suite_scans_records_twice(spark):
    records_df = stage(
        make_paged_source(spark, shop=[[make_event("a")]]).records, "records"
    )
    assert (
        get_physical_plan(
            suite.run_page_suite(records_df, rules.ValidationRules(FIXED_NOW))
        ).count("FileScan")
        == 2
    )
