"""Spark session defaults and reliable checkpointing.

Jobs run on whatever session the caller hands them. ``make_session`` only
exists for command-line use and tests; it switches on adaptive execution
(runtime partition coalescing and skew-join splitting) and keeps the web UI off.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def make_session(master: str = "local[*]", app_name: str = "salesframe",
                 shuffle_partitions: int | None = None,
                 extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that lineage cuts go to.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting (a test or a laptop run) gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        configured = tempfile.mkdtemp(prefix="salesframe-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two passes over the same rows must see identical partitions,
    and where a chain of changes would otherwise grow an unbounded plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df``, worked out once and read back from Parquet in the shared checkpoint folder.

    Like ``reliable_checkpoint`` this cuts the lineage, but the last stage runs
    only once, and what reads the rows later reads only the columns it needs.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/salesframe-stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def without_inferred_filters(spark: SparkSession) -> Iterator[None]:
    """Plan without deriving filters from column definitions.

    That step takes time that explodes with the size of the expressions, and
    brings nothing where these are rules and not keys.
    """
    name = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)
