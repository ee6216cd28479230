"""Parquet tables read with a fixed schema (no inference).

A table ``name`` lives at ``<root>/<name>.parquet``. The fixed schema makes a
drifted source fail at read time instead of producing wrong columns, and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txmine.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    source_table: str | None = None,
    columns: dict[str, str] | None = None,
    num_partitions: int = 64,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read table ``name`` from a database over JDBC as parallel range scans.

    The table's first declared column (its increasing row id) splits the
    read: one bounded query fetches its minimum and maximum, then
    ``num_partitions`` tasks each read one id range, so no task holds the
    whole table. ``columns`` maps our column names to the source's where
    they differ; the result is cast to the declared schema, so every job
    sees the same columns as from parquet. Connection settings (user,
    password, driver) come from the caller in ``properties``.
    """
    schema = TABLE_SCHEMAS[name]
    columns = columns or {}
    src = source_table or name
    key = columns.get(schema.fields[0].name, schema.fields[0].name)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {src}) bounds", properties=properties
    ).first()
    props = {**properties, "fetchsize": str(fetch_size)}
    if bounds is None or bounds["lo"] is None:
        raw = spark.read.jdbc(url, src, properties=props)
    else:
        raw = spark.read.jdbc(
            url,
            src,
            column=key,
            lowerBound=int(bounds["lo"]),
            upperBound=int(bounds["hi"]) + 1,
            numPartitions=num_partitions,
            properties=props,
        )
    return raw.select(*[raw[columns.get(f.name, f.name)].cast(f.dataType).alias(f.name) for f in schema.fields])
