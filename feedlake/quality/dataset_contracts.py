"""Validate datasets against their pinned contracts."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlake.operators.joins import union_all
from feedlake.quality.contract_config import Contract, ContractConfig
from feedlake.quality.contract_rules import Tables, Unique
from feedlake.quality.reports import CheckReport
from feedlake.session import create_local_df, run_concurrently
from feedlake.sources.csv_files import export_csv, read_csv, read_export
from feedlake.storage.locations import Location

log = logging.getLogger(__name__)

RESULT_SCHEMA = (
    "contract_name STRING, contract_version STRING, rule_name STRING, rows_checked BIGINT, "
    "failed_rows BIGINT, check_status STRING"
)


def export_datasets(config: ContractConfig, tables: Tables, folder: Location) -> Tables:
    """Export the datasets as CSV and read them back, so checks run on what consumers receive."""

    def export_table(name: str) -> DataFrame:
        fields = StructType.fromDDL(config.schemas[name]).fields
        typed_columns = [F.col(field.name).cast(field.dataType) for field in fields]
        export_csv(tables[name].select(*typed_columns), folder / name)
        return read_export(folder / name, config.schemas[name])

    exports = run_concurrently(
        folder.spark, *[partial(export_table, name) for name in config.schemas]
    )
    return dict(zip(config.schemas, exports, strict=True))


def read_datasets(config: ContractConfig, folder: Location) -> Tables:
    """Read externally exported datasets from `<folder>/<table>.csv`."""
    schemas = config.schemas.items()
    return {name: read_csv(folder / f"{name}.csv", schema) for name, schema in schemas}


def _count_failures(contract: Contract, tables: Tables) -> tuple[int, list[int]]:
    """Count the total rows and the failing rows for each of `rule_names` in a single query."""
    df = tables[contract.table]
    row_rule_counts = [
        F.count_if(rule.fails()).alias(f"row_{i}")
        for i, rule in enumerate(contract.row_rules)
    ]
    value_rule_counts = [
        rule.failing_values(df, tables).selectExpr(f"count AS value_{i}")
        for i, rule in enumerate(contract.value_rules)
    ]
    counts = union_all(
        df.agg(F.count("*").alias("rows"), *row_rule_counts), *value_rule_counts
    )
    rows_checked, *failure_counts = counts.agg(*map(F.sum, counts.columns)).first()
    return rows_checked, [count or 0 for count in failure_counts]


def check_contracts(config: ContractConfig, tables: Tables) -> CheckReport:
    """Check the contracts in order. Once one fails, skip the rest without reading their tables."""
    results, failed_checks = [], []
    for contract in config.contracts:
        pin = contract.name, contract.version
        if failed_checks:
            results += [
                (*pin, rule, None, None, "skipped") for rule in contract.rule_names
            ]
            continue
        rows_checked, failure_counts = _count_failures(contract, tables)
        for rule, count in zip(contract.rule_names, failure_counts, strict=True):
            results.append(
                (*pin, rule, rows_checked, count, "failed" if count else "passed")
            )
            if count:
                failed_checks.append(f"{contract.name}.{rule}")
    if failed_checks:
        log.error("the dataset contracts failed: %s", ", ".join(failed_checks))
    spark = tables[config.contracts[0].table].sparkSession
    return CheckReport(create_local_df(spark, results, RESULT_SCHEMA), failed_checks)


def _find_violations(contract: Contract, tables: Tables) -> DataFrame:
    df = tables[contract.table]
    row_key = F.col(contract.key).alias("row_key")
    failed_rules = F.array(
        *[F.when(rule.fails(), rule.kind) for rule in contract.row_rules]
    )
    row_violations = df.select(
        F.explode(failed_rules.cast("array<string>")).alias("rule_name"), row_key
    )
    # A duplicate key cannot identify a single row, so those violations are counted but not listed.
    value_violations = [
        rule.failing_rows(df, contract.key, tables).select(
            F.lit(rule.kind).alias("rule_name"), row_key
        )
        for rule in contract.value_rules
        if rule != Unique(contract.key)
    ]
    violations = union_all(row_violations.dropna(subset="rule_name"), *value_violations)
    return violations.select(
        F.lit(contract.name).alias("contract_name"), "rule_name", "row_key"
    )


def write_violations(
    config: ContractConfig, tables: Tables, output: Location
) -> DataFrame:
    """Write and return the row key and rule name of each violation, across all contracts."""
    violations = [_find_violations(contract, tables) for contract in config.contracts]
    return output.write_table(union_all(*violations))
