"""Blocks of rows that follow each other by id, small enough for one task each."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_blocks(df: DataFrame, id_col: str, text_col: str, block: str, chars: int, most: int | None = None) -> DataFrame:
    """Add column ``block``: numbers that rise with the numeric id, ``chars`` of text each on average.

    A block is a range of ids, so it holds the same rows whenever it is read.
    Only the limits between blocks come to the driver; with ``most``, there are
    at most so many blocks, larger ones if need be. Null ids form the last block.
    """
    total = df.agg(F.sum(F.length(text_col))).first()[0] or 0
    n = max(1, math.ceil(total / chars))
    n = min(n, most or n)
    shares = [k / n for k in range(1, n)]
    limits = df.agg(F.percentile_approx(F.col(id_col).cast("double"), shares, max(10_000, 20 * n))).first()[0] if shares else []
    splits = [-math.inf, *sorted(set(limits or [0.0])), math.inf]
    number = free_name(df, "id_as_number")
    return (Bucketizer(splits=splits, inputCol=number, outputCol=block, handleInvalid="keep")
            .transform(df.withColumn(number, F.col(id_col).cast("double")))
            .withColumn(block, F.col(block).cast("int")).drop(number))
