"""The sales fact: order lines with revenue, and who gets credit for them.

Order lines may be stored more than once (a batch loaded twice); a line counts
once per ``orderDetailsNumber``. Deduplication shuffles the lines by
``orderNumber``, which every per-order aggregate and the join to order headers
then reuse without another exchange.

Revenue is credited to the customer's *current* sales rep and that rep's office;
customers without a rep, or whose rep is unknown, count towards nobody.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.exprs import line_revenue, to_double
from salesframe.sources.tables import Tables


# Stored lines that one task deduplicates and sums up, on average.
LINES_IN_PART = 500_000


def distinct_lines(orderdetails: DataFrame) -> DataFrame:
    """One row per orderDetailsNumber, hash-partitioned by orderNumber.

    Copies are whole-row repeats, so they share their orderNumber and the
    deduplication can run inside the orderNumber partitioning. There are more
    partitions for more lines, so that the memory of a task stays the same.
    """
    least = orderdetails.sparkSession.sparkContext.defaultParallelism
    parts = max(least, math.ceil(orderdetails.count() / LINES_IN_PART))
    return (orderdetails.repartition(parts, "orderNumber")
            .dropDuplicates(["orderNumber", "orderDetailsNumber"]))


def revenue_lines(t: Tables) -> DataFrame:
    """Distinct lines with an exact decimal ``rev`` column."""
    return distinct_lines(t.orderdetails).withColumn("rev", line_revenue())


def order_revenue(t: Tables) -> DataFrame:
    """Per order with at least one line: exact revenue and number of lines."""
    return revenue_lines(t).groupBy("orderNumber").agg(
        F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("n_lines"))


def credited_customers(t: Tables) -> DataFrame:
    """Customers whose rep exists, with that rep's officeCode.

    One row per such customer; the office itself need not exist.
    """
    reps = t.employees.select(F.col("employeeNumber").alias("salesRepEmployeeNumber"),
                              "officeCode")
    return (t.customers.select("customerNumber", "salesRepEmployeeNumber")
            .join(reps, "salesRepEmployeeNumber"))


def sales_fact(t: Tables) -> DataFrame:
    """One row per distinct line whose order, customer, rep, office and product
    all exist: the office-to-product chain behind the reports."""
    offices = F.broadcast(t.offices.select("officeCode", F.col("city").alias("office_city")))
    products = t.products.select("productCode", "productLine")
    orders = t.order_headers.select("orderNumber", "orderDate", "status", "customerNumber")
    cust = credited_customers(t).join(offices, "officeCode")
    lines = revenue_lines(t).select(
        "orderNumber", "orderDetailsNumber", "productCode", "quantityOrdered", "rev")
    fact = (lines.join(orders, "orderNumber")
            .join(cust, "customerNumber")
            .join(products, "productCode"))
    return fact.select(
        "officeCode", "office_city",
        F.col("salesRepEmployeeNumber").alias("employeeNumber"),
        "customerNumber", "orderNumber", "orderDate", "status", "orderDetailsNumber",
        "productCode", "productLine", to_double("rev").alias("revenue"), "quantityOrdered")
