"""Runnable source and sink jobs: schema-checked scans, the full reload and
table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.sources import load, sink, tables
from salesframe.sources.tables import Tables


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, register and profile every table."""
    return tables.scan_tables(spark, data_dir)


def bulk_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the ten relational tables from ``data_dir`` into typed tables."""
    return load.bulk_load(spark, data_dir, out_dir or sink.fresh_output_dir(spark, "load"))


def write_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 names: tuple[str, ...] = ("order_headers", "orderdetails")) -> DataFrame:
    """Write the named tables to new folders and report rows written."""
    t = Tables(spark, data_dir)
    return sink.write_tables(spark, {n: t[n] for n in names},
                             out_dir or sink.fresh_output_dir(spark, "write"))
