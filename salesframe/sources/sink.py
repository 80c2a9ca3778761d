"""Writing tables: each to a new folder, all-or-nothing per table.

A table is first written to a staging folder beside its destination and then
renamed into place, so readers never see a half-written table and a rerun
after a failure starts clean (the staging folder's name starts with ``_``, which
readers skip, and it is removed on failure). Writing into an existing folder is
refused unless it is to be replaced; the old copy then moves aside. Row
counts come from a Spark ``Observation`` on the write itself, not a second pass.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesframe.session import checkpoint_dir


class TableExists(FileExistsError):
    """The destination folder of a table already exists."""


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), replace: bool = False) -> int:
    """Write ``df`` as Parquet to the folder ``path``; return rows written.

    With ``replace``, a table already there moves to a hidden folder beside it,
    ``_<name>.replaced-…``, which is the caller's to delete.
    """
    spark = df.sparkSession
    if path_exists(spark, path) and not replace:
        raise TableExists(path)
    folder, name = os.path.split(path.rstrip("/"))
    staging = f"{folder}/_{name}.staging-{uuid.uuid4().hex}"
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, path)
    try:
        writer.parquet(staging)
    except Exception:
        fs.delete(src, True)
        raise
    if fs.exists(dst):
        _, old = _fs(spark, f"{folder}/_{name}.replaced-{uuid.uuid4().hex}")
        if not fs.rename(dst, old):
            raise OSError(f"could not move the old copy of {path} aside")
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {path}")
    return int(obs.get["rows"])


def write_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str,
                 partition_by: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Write each named table to ``out_dir/<name>``; one row per table with the
    rows written (repeats included)."""
    rows = []
    for name, df in tables.items():
        n = write_table(df, os.path.join(out_dir, name), (partition_by or {}).get(name, ()))
        rows.append((name, n))
    return spark.createDataFrame(rows, "table_name string, rows_written long")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for a job's outputs inside the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "salesframe-out", f"{job}-{uuid.uuid4().hex}")
