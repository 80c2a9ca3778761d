"""Staff hierarchy, notes and role flags.

The hierarchy is an adjacency list (``reportsTo``) that is only ever read one
level deep, so a single self-join suffices; no recursion is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.exprs import is_manager, is_rep
from salesframe.functions.ranking import positions
from salesframe.sources.tables import Tables


def employee_roles(t: Tables) -> DataFrame:
    """Case- and space-sensitive role flags from the job title."""
    return t.employees.select(
        "employeeNumber", "jobTitle",
        F.coalesce(is_rep(), F.lit(False)).alias("is_rep"),
        F.coalesce(is_manager(), F.lit(False)).alias("is_manager"),
        F.coalesce(F.col("jobTitle") == F.lit("President"), F.lit(False)).alias("is_president"))


def direct_reports(t: Tables) -> DataFrame:
    """Each manager's direct reports with email, title and office city."""
    out = (t.employees.filter(F.col("reportsTo").isNotNull())
           .join(F.broadcast(t.offices.select("officeCode", F.col("city").alias("office_city"))),
                 "officeCode")
           .select(F.col("reportsTo").alias("manager"), "employeeNumber", "firstName",
                   "lastName", "email", "jobTitle", "office_city"))
    order = [F.lower("lastName"), F.col("lastName"), F.lower("firstName"), F.col("firstName"),
             F.col("employeeNumber")]
    return positions(out, order, group=["manager"])


def _newest_note() -> list[F.Column]:
    return [F.col("reportDate").desc_nulls_last(), F.col("reportId").desc()]


def team_reports(t: Tables) -> DataFrame:
    """Notes written by each manager's direct reports, newest first."""
    authors = t.employees.filter(F.col("reportsTo").isNotNull()).select(
        F.col("reportsTo").alias("manager"), "employeeNumber", "firstName", "lastName",
        "jobTitle")
    out = (t.employee_reports.join(authors, "employeeNumber")
           .select("manager", "reportId", "employeeNumber", "firstName", "lastName",
                   "jobTitle", "reportContent", "reportDate"))
    return positions(out, _newest_note(), group=["manager"])


def report_history(t: Tables) -> DataFrame:
    """Every employee's own notes, newest first (unknown authors kept)."""
    out = t.employee_reports.select("employeeNumber", "reportId", "reportDate",
                                    "reportContent")
    return positions(out, _newest_note(), group=["employeeNumber"])


def payment_history(t: Tables) -> DataFrame:
    """Every customer's payments, newest first, then by check number."""
    out = t.payments.select("customerNumber", "checkNumber", "paymentDate", "amount")
    return positions(out, [F.col("paymentDate").desc(), F.col("checkNumber").asc()],
                     group=["customerNumber"])
