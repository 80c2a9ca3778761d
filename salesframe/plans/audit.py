"""Nightly data-quality audit and the quarantine of bad rows.

Every table's rows are flagged once with all the rules they break (primary
key, NOT NULL, length, foreign keys). Flagged rows go to a quarantine table
(one row per broken rule, with the rule name), clean rows to a clean table,
and the summary counts rows per (table, rule). The flagged frame is
checkpointed once so that the two writes and the summary read the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators import quality
from salesframe.operators.quality import flag_rows
from salesframe.session import reliable_checkpoint
from salesframe.sources.schemas import LOAD_ORDER
from salesframe.sources.sink import fresh_output_dir, write_table
from salesframe.sources.tables import Tables


def audit(t: Tables, out_dir: str, tables: list[str] = LOAD_ORDER) -> DataFrame:
    summaries = []
    for table in tables:
        flagged = reliable_checkpoint(flag_rows(t, table))
        bad = flagged.filter(F.size("violations") > 0)
        quarantine = bad.select("*", F.explode("violations").alias("rule")).drop("violations")
        clean = flagged.filter(F.size("violations") == 0).drop("violations")
        write_table(quarantine, os.path.join(out_dir, "quarantine", table))
        write_table(clean, os.path.join(out_dir, "clean", table))
        summaries.append(quarantine.groupBy("rule").agg(
            F.count(F.lit(1)).cast("long").alias("violating_rows"))
            .select(F.lit(table).alias("table_name"), "rule", "violating_rows"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def data_quality_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Violations per (table, rule); bad rows quarantined, clean rows kept apart."""
    return audit(Tables(spark, data_dir), out_dir or fresh_output_dir(spark, "audit"))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_constraints(Tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_foreign_keys(Tables(spark, data_dir))


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_products(Tables(spark, data_dir))


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_customers(Tables(spark, data_dir))


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_payments(Tables(spark, data_dir))


def validate_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_offices(Tables(spark, data_dir))


def validate_staff_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_staff_records(Tables(spark, data_dir))
