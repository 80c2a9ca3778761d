"""Column expressions shared by the reports, searches and change jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money columns are doubles holding whole cents; summing them as decimals
# makes totals exact and independent of how rows are partitioned.
PRICE = "decimal(12,2)"

# Statuses an order may be set to, spelt exactly.
ORDER_STATUSES = ["In Process", "On Hold", "Shipped", "Resolved", "Cancelled", "Disputed"]

# Title keywords that make an employee a manager (case-sensitive in the
# application code, case-insensitive in the SQL reports).
LEADER_KEYWORDS = ["Manager", "President", "VP"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(qty: str | Column = "quantityOrdered",
                 price: str | Column = "priceEach") -> Column:
    """quantity × price as an exact decimal."""
    return col(qty).cast("decimal(10,0)") * col(price).cast(PRICE)


def to_double(c: str | Column) -> Column:
    return col(c).cast("double")


def fold_key(c: str | Column) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.lower(F.rtrim(col(c)))


def name_order(c: str) -> list[Column]:
    """Sort names by lower case, then as stored."""
    return [F.lower(F.col(c)), F.col(c)]


def is_rep(title: str | Column = "jobTitle") -> Column:
    return col(title) == F.lit("Sales Rep")


def is_manager(title: str | Column = "jobTitle") -> Column:
    t = col(title)
    return t.contains("Manager") | t.contains("President") | t.contains("VP")


def is_leader_ci(title: str | Column = "jobTitle") -> Column:
    t = F.lower(col(title))
    return t.contains("manager") | t.contains("president") | t.contains("vp")


def full_name(first: str = "firstName", last: str = "lastName") -> Column:
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def safe_ratio(num: Column, den: Column, zero: float | None = 0.0) -> Column:
    """num ÷ den as a double, ``zero`` when den is 0 or null."""
    value = to_double(num) / to_double(den)
    return F.when((den.isNull()) | (den == 0), F.lit(zero).cast("double")).otherwise(value)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def strip_ws(c: str | Column) -> Column:
    """Remove outer white space, Unicode spaces included (like Python's str.strip)."""
    return F.regexp_replace(col(c), r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$", "")


def ascii_decimal(c: str | Column) -> Column:
    """Parse a plain ASCII decimal (sign, digits, one point) as decimal(38,10).

    Anything else is null: ``nan``, ``inf``, exponents, underscores, non-ASCII
    digits and blanks all fail, unlike a float parser.
    """
    v = col(c)
    ok = v.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, v.try_cast("decimal(38,10)"))


def ascii_integer(c: str | Column) -> Column:
    """Parse ASCII digits with an optional sign as a long; anything else, or what
    a long cannot hold, is null."""
    v = col(c)
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("bigint"))


def stated_quantity(c: str | Column) -> Column:
    """Units that an order line is set to: an ASCII integer, or 1 for any other
    text. A number that an int can't hold is null."""
    v = col(c)
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("int")).otherwise(F.lit(1))


def is_natural(c: str | Column) -> Column:
    """Whether a text is an ASCII integer of at least 0, however long."""
    return col(c).rlike(r"^(\+?[0-9]+|-0+)$")


def is_positive(c: str | Column) -> Column:
    """Whether a text is a plain ASCII decimal above 0, however long or small."""
    return col(c).rlike(r"^\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)$") & col(c).rlike("[1-9]")


def money_text(c: str | Column) -> Column:
    """Two decimals with comma thousands separators and a leading '-' (1,234.50)."""
    return F.format_number(col(c).cast("decimal(38,2)"), 2)


def decimal_text(c: str | Column) -> Column:
    """An exact decimal as plain text without trailing fractional zeros or a
    trailing point (1000, 1234.5).

    For a sum of cents this is also the shortest text that reads back to the
    same double, since two decimals of at most 15 significant digits never
    round to one double.
    """
    text = col(c).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
