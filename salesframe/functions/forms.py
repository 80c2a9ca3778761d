"""Reading raw back-office form posts.

A post carries its fields as a list of (name, value) pairs, exactly as
submitted: a field may be missing or sent twice. The first occurrence wins and
a missing field reads as the empty string. All of this is array functions on
the row, so it stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.exprs import strip_ws

# Python's str.isspace() characters, as a Java regex class.
WHITESPACE_CLASS = r"[\s\p{Z}\x1c-\x1f\x85]"


def raw_field(name: str, fields: str = "fields") -> Column:
    """First submitted value of a field, '' when missing (not stripped)."""
    first = F.try_element_at(F.filter(F.col(fields), lambda f: f["name"] == F.lit(name)),
                             F.lit(1))
    return F.coalesce(first["value"], F.lit(""))


def field(name: str, strip: bool = True) -> Column:
    """First submitted value of a field, stripped of outer white space."""
    v = raw_field(name)
    return strip_ws(v) if strip else v


def with_fields(posts: DataFrame, names: Iterable[str], strip: bool = True,
                prefix: str = "f_") -> DataFrame:
    """Add one column per named field (``f_<name>``)."""
    return posts.select("*", *[field(n, strip).alias(prefix + n) for n in names])


def posts_of(posts: DataFrame, forms: Sequence[str]) -> DataFrame:
    return posts.filter(F.col("form").isin(list(forms)))


def error_array(rules: Sequence[tuple[Column, str]]) -> Column:
    """Codes of the failed rules, in rule order (each rule's column is true on failure)."""
    return F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(F.lit(None).cast("string"))
        for cond, code in rules]))


def is_digits(c: Column) -> Column:
    """Only ASCII digits (a numeric key given as text)."""
    return c.rlike(r"^[0-9]+$")


def target_number(c: str = "target") -> Column:
    """The post's target as a long when it is ASCII digits that fit one, else null."""
    v = F.col(c)
    return F.when(is_digits(v), v.try_cast("bigint"))
