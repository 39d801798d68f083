"""Load delimited exports into typed tables and quarantine the rows that fail validation."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.constraints import Check, with_violated_rules
from tallyloom.plans.maintenance.parallel import for_each_table
from tallyloom.plans.maintenance.rules import build_business_rules, build_not_null_rules
from tallyloom.sources import filesystem
from tallyloom.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_delimited,
    write_delimited,
)
from tallyloom.sources.schemas import BUSINESS_TABLES
from tallyloom.sources.scratch import materialize, new_scratch_path
from tallyloom.sources.stored import VersionedTable, quarantine
from tallyloom.sources.tables import Source, read_table


def export_source_files(
    spark: SparkSession, source: Source, files_dir: str
) -> tuple[str, ...]:
    """Write each business table as delimited files to the new directory `<files_dir>/<table>`.

    Returns the names of the tables in which every record is a single line.
    """

    def export_table(name: str) -> str | None:
        return (
            None
            if write_delimited(read_table(spark, source, name), f"{files_dir}/{name}")
            else name
        )

    return tuple(
        filter(None, for_each_table(spark, export_table, list(BUSINESS_TABLES)))
    )


def load_source_files(
    spark: SparkSession,
    files_dir: str,
    *,
    output_dir: str,
    single_line: tuple[str, ...] = (),
) -> DataFrame:
    """Load the delimited files in `<files_dir>/<table>`, and return the row counts per table.

    Accepted rows replace the table in `<output_dir>/sources`, a directory that any report can use as its
    `source`. Rejected rows go to `<output_dir>/quarantine` with the names of the rules they violate.
    Rows with duplicate keys are all accepted, as the incorrect one is unknown; `source_rule_audit` counts them.
    List the tables with no multiline values in `single_line`, so that their files are splittable.
    """

    def read_files(name: str) -> DataFrame:
        return read_delimited(
            spark, f"{files_dir}/{name}", BUSINESS_TABLES[name], name not in single_line
        )

    # Materialize the two reference tables used in validation so they are parsed once instead of once per rule.
    reference_names = ["lookups", "restaurant_customers"]
    reference_tables = dict(
        zip(
            reference_names,
            for_each_table(
                spark, lambda name: materialize(read_files(name)), reference_names
            ),
            strict=True,
        )
    )
    business_rules = build_business_rules(*reference_tables.values())

    def load_table(name: str) -> DataFrame:
        parse_rules = {"readable": Check(f"{CORRUPT_RECORD_COLUMN} IS NULL")}
        parsed = (
            reference_tables[name] if name in reference_tables else read_files(name)
        )
        validated = with_violated_rules(
            parsed,
            parse_rules | build_not_null_rules(name) | business_rules.get(name, {}),
        )
        # Write once, partitioned by validation result, then promote the accepted partition to the table.
        staging_dir = f"{output_dir}/staging/{name}-{uuid.uuid4().hex}"
        validated.selectExpr(
            "*", "size(broken_rules) = 0 AS accepted"
        ).write.partitionBy("accepted").parquet(staging_dir)
        accepted_dir, rejected_dir = (
            f"{staging_dir}/accepted={partition_value}"
            for partition_value in ("true", "false")
        )
        for partition_dir in (accepted_dir, rejected_dir):
            filesystem.make_folder(spark, partition_dir)

        rejected = quarantine(
            spark.read.schema(validated.schema).parquet(rejected_dir),
            f"{output_dir}/quarantine/{name}",
        )
        loaded = VersionedTable(
            spark, f"{output_dir}/sources/{name}", BUSINESS_TABLES[name]
        ).adopt(accepted_dir)
        load_flags = loaded.selectExpr("true AS loaded").union(
            rejected.selectExpr("false")
        )
        return load_flags.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS rows_read",
            "count_if(loaded) AS rows_loaded",
            "count_if(NOT loaded) AS rows_rejected",
        )

    return reduce(
        DataFrame.union, for_each_table(spark, load_table, list(BUSINESS_TABLES))
    )


def source_files_load(
    spark: SparkSession, source: Source, *, output_dir: str | None = None
) -> DataFrame:
    """Export all business tables as delimited files, load and validate them, and return the row counts per table."""
    files_dir = new_scratch_path(spark, "export")
    single_line = export_source_files(spark, source, files_dir)
    output_dir = output_dir or new_scratch_path(spark, "load")
    return load_source_files(
        spark, files_dir, output_dir=output_dir, single_line=single_line
    )
