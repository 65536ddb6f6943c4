"""Validate SQLite files against the declared schemas before an import and report all issues."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.reshape import union_all
from tallystar.sources import sqlite
from tallystar.sources.catalog import SCHEMAS, SYSTEMS, TEXT, WHOLE

# Statuses that would cause an import to fail.
ISSUE_TYPES = ["missing_table", "missing_column", "unfit_values"]

_METRIC_COLUMNS = ["ordinal", "row_count", "null_count", "unfit_count"]
_FINDINGS_SCHEMA = """table_name string, column_name string, lack string,
    ordinal int, row_count long, null_count long, unfit_count long"""


def inspect_databases(spark: SparkSession, databases: Mapping[str, str]) -> DataFrame:
    """Return one row per expected or actual column of each system's files in ``databases``.

    Each row has the column's position, its row and null counts across all shards, the number of
    values that cannot be cast to the declared type, and a ``status``: one of ``ISSUE_TYPES``,
    ``unexpected_column`` or ``ok``. A declared column that is absent from any shard of its table
    is reported as missing, with null metrics.
    """
    layouts = defaultdict(lambda: defaultdict(list))
    for system, pattern in databases.items():
        for shard in sqlite.find_tables(spark, pattern):
            layouts[sqlite.get_catalog_table_name(system, shard.name)][
                tuple(shard.columns)
            ].append(shard)

    profiles = [
        _profile_shards(spark, t, shards)
        for t in layouts
        for shards in layouts[t].values()
    ]
    missing = [
        (
            table,
            column,
            "missing_column" if actual_columns else "missing_table",
            *[None] * len(_METRIC_COLUMNS),
        )
        for system in databases
        for table, expected_schema in SYSTEMS[system].items()
        for actual_columns in layouts.get(table, [()])
        for column in expected_schema.names
        if sqlite.loosely(column) not in map(sqlite.loosely, actual_columns)
    ]
    findings = union_all(
        [spark.createDataFrame(missing, _FINDINGS_SCHEMA).coalesce(1), *profiles]
    )
    totals = findings.groupBy("table_name", "column_name").agg(
        F.max("lack").alias("lack"),
        F.min("ordinal").alias("ordinal"),
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS[1:]),
    )
    status = (
        F.when(F.isnotnull("lack"), F.col("lack"))
        .when(F.isnull("unfit_count"), "unexpected_column")
        .when(F.col("unfit_count") > 0, "unfit_values")
        .otherwise("ok")
    )
    metrics = (
        F.when(F.isnull("lack"), F.col(name)).alias(name) for name in _METRIC_COLUMNS
    )
    return totals.select("table_name", "column_name", *metrics, status.alias("status"))


def _profile_shards(spark: SparkSession, table: str, shards: list[Row]) -> DataFrame:
    """Profile all columns of shards that share a column layout, in a single scan."""
    declared = {sqlite.loosely(field.name): field for field in SCHEMAS.get(table, [])}
    expected = {name: declared.get(sqlite.loosely(name)) for name in shards[0].columns}
    findings = []
    for position, (name, field) in enumerate(expected.items()):
        value = F.col(str(position))
        invalid_count = F.lit(None).cast(WHOLE)
        if field is not None:
            cast_value = F.try_validate_utf8(value.cast(TEXT)).try_cast(field.dataType)
            name, invalid_count = field.name, F.count(value) - F.count(cast_value)
        metrics = (
            F.lit(position + 1),
            F.count("*"),
            F.count_if(value.isNull()),
            invalid_count,
        )
        findings.append(F.struct(F.lit(table), F.lit(name), F.lit(None), *metrics))
    int_columns = [
        name for name, field in expected.items() if field and field.dataType == WHOLE
    ]
    findings_array = F.array(
        *(finding.cast(f"struct<{_FINDINGS_SCHEMA}>") for finding in findings)
    )
    return (
        sqlite.read_raw_values(spark, shards, int_columns)
        .agg(findings_array.alias("all"))
        .select(F.inline("all"))
    )
