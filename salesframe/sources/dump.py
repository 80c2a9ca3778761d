"""Parsing SQL dump text (multi-row ``INSERT … VALUES``) into table rows.

A statement ends with a semicolon at the end of a line and may span many lines;
statements are independent, so tasks split the text between them. A tuple is
read field by field from its opening bracket. Strings resolve backslash escapes
and doubled quotes; ``NULL`` becomes null. A tuple that cannot be read, or whose
field count does not fit the columns, is reported with ``parse_ok`` false, and
reading goes on at the next one. Tuples are numbered from 1 through all
files of a dump, in the order of their names, with the distributed ranking.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.ranking import positions
from salesframe.sources.schemas import SCHEMAS

HEAD = re.compile(r"(?:^|\n)\s*INSERT\s+INTO\s+`?(\w+)`?\s*(?:\(([^)]*)\))?\s*VALUES\s*", re.I)
FIELD = re.compile(r"\s*(?:'((?:[^'\\]|\\.|'')*)'|([^\s,()']+))\s*([,)])", re.S)
NEXT_TUPLE = re.compile(r"\)\s*,\s*\(")
ESCAPE = re.compile(r"\\(.)|''", re.S)
# What a letter after a backslash stands for; other characters stand for themselves.
ESCAPED = {"0": "\0", "n": "\n", "t": "\t", "r": "\r", "b": "\b", "Z": "\x1a"}


def unescape(text: str) -> str:
    """A quoted string's text, with all escapes resolved in one pass."""
    return ESCAPE.sub(lambda m: "'" if m[1] is None else ESCAPED.get(m[1], m[1]), text)


def read_tuples(statement: str, at: int) -> Iterator[list[str | None] | None]:
    """The fields of each tuple from position ``at`` on; None for one that cannot be read."""
    at = statement.find("(", at)
    while at >= 0:
        fields, place = [], at + 1
        while match := FIELD.match(statement, place):
            quoted, plain, mark = match.groups()
            fields.append(unescape(quoted) if quoted is not None else None if plain == "NULL" else plain)
            place = match.end()
            if mark == ")":
                yield fields
                at = statement.find("(", place)
                break
        else:
            yield None
            following = NEXT_TUPLE.search(statement, place)
            at = following.end() - 1 if following else -1


def parse_dump(lines: DataFrame) -> DataFrame:
    """``lines`` has ``file``, ``line_no`` and ``value`` (one statement each).

    Returns table_name, tuple_no (from 1 through all files), parse_ok and values.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                if head := HEAD.search(row.value):
                    table, columns = head[1], head[2]
                    width = len(columns.split(",")) if columns else len(SCHEMAS[table].fields) if table in SCHEMAS else None
                    found = [x if x is not None and len(x) == (width or len(x)) else None for x in read_tuples(row.value, head.end())]
                    yield pd.DataFrame({"file": row.file, "line_no": row.line_no, "pos": range(len(found)), "table_name": table,
                                        "parse_ok": [x is not None for x in found], "values": found})

    parsed = lines.select("file", "line_no", "value").mapInPandas(
        parse, "file string, line_no bigint, pos int, table_name string, parse_ok boolean, values array<string>")
    numbered = positions(parsed, ["file", "line_no", "pos"], name="tuple_no")
    return numbered.select("table_name", F.col("tuple_no").cast("long"), "parse_ok", "values")


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Dump files as (file, line_no, value), a statement each, numbered in file order."""
    return spark.read.option("lineSep", ";\n").text(path).select(
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("line_no"), "value")


def typed_rows(parsed: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """The parsed tuples of one table cast back to its declared schema."""
    schema = SCHEMAS[table]
    names = columns or schema.fieldNames()
    rows = parsed.filter((F.col("table_name") == table) & F.col("parse_ok"))
    return rows.select(*[
        F.col("values")[names.index(f.name)].cast(f.dataType).alias(f.name)
        if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema])
