"""Reading the back-office tables under their fixed schemas.

``Tables`` is a lazy, immutable bundle of named DataFrames. Reading a table
costs nothing until an action runs; Catalyst then prunes columns and pushes
filters into each Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.sources.schemas import ALL_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared column types."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table under its declared schema (no inference, no merging)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def verify_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise ``SchemaMismatch`` when the stored types differ from the declared ones.

    Only the Parquet footer is read. Spark would otherwise widen some types
    silently (int to bigint, for example), which must not pass unnoticed.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(data_dir, name)).schema}
    problems = []
    for field in SCHEMAS[name]:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


class Tables:
    """Named DataFrames of one data set, read lazily and memoised."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped for changed versions."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, merged)

    def register_views(self, names: Iterable[str] = ALL_TABLES) -> None:
        """Expose tables to ``spark.sql`` under their own names."""
        for name in names:
            self[name].createOrReplaceTempView(name)


def scan_tables(spark: SparkSession, data_dir: str,
                names: Iterable[str] = ALL_TABLES) -> DataFrame:
    """Check every table's schema, register it for SQL and profile it.

    One row per table: stored row count (repeats included) and the number of
    distinct values of its first column. All tables are profiled in one job:
    the per-table aggregates are unioned, so Spark runs them side by side.
    """
    tables = Tables(spark, data_dir)
    parts = []
    for name in names:
        verify_schema(spark, data_dir, name)
        df = tables[name]
        df.createOrReplaceTempView(name)
        first = SCHEMAS[name].fields[0].name
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(first)).alias("distinct_first")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
