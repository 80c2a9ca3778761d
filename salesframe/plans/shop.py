"""Shop jobs: current carts, cart totals, line numbering and the cut-off run
that turns every open cart into an order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.functions.ranking import positions
from salesframe.operators import carts
from salesframe.session import stored
from salesframe.sources.schemas import SCHEMAS
from salesframe.sources.sink import fresh_output_dir, write_tables
from salesframe.sources.tables import Tables

WEB_ORDER_COMMENT = "Web Order"
REQUIRED_AFTER_DAYS = 7


def cart_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.cart_state(Tables(spark, data_dir))


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return carts.cart_totals(Tables(spark, data_dir))


def number_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return carts.number_order_lines(carts.cart_state(t)).select(
        "customerNumber", "productCode", "orderLineNumber")


def cart_orders(t: Tables, as_of: dt.date | str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New order headers and lines for every open cart of a known customer, and
    the carts left open (those of unknown customers).

    Order numbers continue from the maximum in customer order; line keys
    continue from the maximum in (order, line) order.
    """
    day = F.lit(str(as_of)).cast("date")
    open_carts = stored(carts.cart_state(t))
    known = open_carts.join(t.customers.select("customerNumber"), "customerNumber", "left_semi")
    buyers = known.select("customerNumber").distinct()
    top_order = t.order_headers.agg(F.coalesce(F.max("orderNumber"), F.lit(0)).cast("long")
                                    .alias("_top"))
    heads = (positions(buyers, [F.col("customerNumber").asc()], name="_k")
             .crossJoin(F.broadcast(top_order))
             .select((F.col("_top") + F.col("_k")).alias("orderNumber"), "customerNumber"))
    numbered = carts.number_order_lines(known).join(heads, "customerNumber")
    top_line = t.orderdetails.agg(F.coalesce(F.max("orderDetailsNumber"), F.lit(0))
                                  .cast("long").alias("_top"))
    lines = (positions(numbered, [F.col("orderNumber").asc(), F.col("orderLineNumber").asc()],
                       name="_k").crossJoin(F.broadcast(top_line))
             .withColumn("orderDetailsNumber", F.col("_top") + F.col("_k")))
    headers = heads.select("orderNumber", day.alias("orderDate"),
                           F.date_add(day, REQUIRED_AFTER_DAYS).alias("requiredDate"),
                           F.lit(None).cast("date").alias("shippedDate"),
                           F.lit("In Process").alias("status"),
                           F.lit(WEB_ORDER_COMMENT).alias("comments"), "customerNumber")
    details = lines.select("orderDetailsNumber", "orderNumber", "productCode",
                           F.least("quantity", F.lit(2**31 - 1)).cast("int").alias("quantityOrdered"),
                           F.col("price").alias("priceEach"),
                           F.col("orderLineNumber").cast("smallint").alias("orderLineNumber"))
    left_open = open_carts.join(buyers, "customerNumber", "left_anti")
    return headers, details, left_open


def place_cart_orders(spark: SparkSession, data_dir: str, as_of: str = "2006-01-02",
                      out_dir: str | None = None) -> DataFrame:
    """Place every open cart as an order at the cut-off date; append the new
    headers and lines to the order tables and keep only unordered carts."""
    t = Tables(spark, data_dir)
    headers, details, left_open = cart_orders(t, as_of)
    out = out_dir or fresh_output_dir(spark, "cart_orders")
    write_tables(spark, {
        "order_headers": t.order_headers.unionByName(
            headers.select(*SCHEMAS["order_headers"].fieldNames())),
        "orderdetails": t.orderdetails.unionByName(
            details.select(*SCHEMAS["orderdetails"].fieldNames())),
        "open_carts": left_open}, out)
    written = spark.read.parquet(f"{out}/order_headers")
    new_heads = written.join(t.order_headers.select("orderNumber"), "orderNumber", "left_anti")
    new_lines = spark.read.parquet(f"{out}/orderdetails").join(
        t.orderdetails.select("orderDetailsNumber"), "orderDetailsNumber", "left_anti")
    return new_lines.join(new_heads, "orderNumber").select(
        "orderNumber", "customerNumber", "orderDate", "requiredDate", "status", "comments",
        "orderDetailsNumber", "productCode", "quantityOrdered", "priceEach",
        F.col("orderLineNumber").cast("int").alias("orderLineNumber"))
