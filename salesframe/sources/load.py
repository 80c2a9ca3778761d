"""Full reload of the relational tables, parents before children.

Each raw table is read under its declared schema, written as a typed table
(replacing the previous copy), and its rows are checked for key, NOT NULL,
length and foreign-key violations against the tables loaded so far. Failing
rows are counted and kept, as the source database would keep them. A missing
or unreadable table stops the load: it gets a row with ``rows_read`` null and
later tables get no row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.quality import flag_rows
from salesframe.sources.schemas import LOAD_ORDER
from salesframe.sources.sink import write_table
from salesframe.sources.tables import Tables, read_table, verify_schema


def bulk_load(spark: SparkSession, raw_dir: str, out_dir: str,
              order: list[str] = LOAD_ORDER) -> DataFrame:
    loaded: dict[str, DataFrame] = {}
    report = []
    for position, name in enumerate(order, start=1):
        try:
            verify_schema(spark, raw_dir, name)
            raw = read_table(spark, raw_dir, name)
            read = raw.count()
            target = os.path.join(out_dir, name)
            written = write_table(raw, target, replace=True)
        except Exception:  # a missing or unreadable table ends the load
            report.append((position, name, None, None, None))
            break
        loaded[name] = spark.read.schema(raw.schema).parquet(target)
        # Checks read the typed copies; parents were loaded first, and a parent
        # not yet loaded (only employees → employees) is this very table.
        bundle = Tables(spark, out_dir, loaded)
        flagged = flag_rows(bundle, name).filter(F.size("violations") > 0).count()
        report.append((position, name, read, written, flagged))
    return spark.createDataFrame(
        report, "position int, table_name string, rows_read long, rows_written long, "
                "rows_flagged long")
