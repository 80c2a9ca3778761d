"""Keeping every shopper's cart current as cart events stream in.

Events arrive out of order, hours or days late, and sometimes twice, yet a cart
is what they give in (event_ts, event_id) order. The stream keeps, for each
customer, just the events that can still matter, in Spark's keyed state:

* the last clear of the cart and the last remove of each product; whatever
  happened before these is dropped, and ignored if it arrives later;
* the last quantity set, and the newest add before it, which tells whether the
  product was in the cart when the quantity was set;
* the adds after that, with their ids, so that a repeated one counts once.

A micro-batch thus reads its own events and the state of their customers. It
appends these customers' carts to the carts table, each with a version that
counts up; the highest is current. Source offsets, state and the table's
commit log let a stopped job go on without losing or repeating an event.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salesframe.operators.carts import MOST_UNITS, parse_quantity
from salesframe.operators.catalog import selling_price
from salesframe.sources.schemas import SCHEMAS
from salesframe.sources.sink import fresh_output_dir
from salesframe.sources.tables import read_table, table_path

LINES = "customerNumber bigint, version bigint, productCode string, quantity bigint"
CARTS = "customerNumber bigint, version bigint, productCode string, quantity bigint, productName string, price double"
#: Stands for a missing event time or id, which sorts first.
EARLIEST = -(2**63)
#: Customers share this many entries of the state, as each entry that a batch touches
#: costs about as much as hundreds of events. Saved state is only valid for one number.
CUSTOMER_GROUPS = 4096


class CartLine:
    """What is kept of one product's events in one cart; moments are (time, event id)."""

    def __init__(self, removed=None, last_set=None, units=0, add_before=None, adds=()):
        self.removed = removed and tuple(removed)
        self.last_set, self.units = last_set and tuple(last_set), units
        self.add_before = add_before and tuple(add_before)
        self.adds = {(at, event): units for at, event, units in adds}

    def stored(self) -> list:
        return [self.removed, self.last_set, self.units, self.add_before, [[*at, units] for at, units in self.adds.items()]]

    def forget(self, until: tuple) -> None:
        """Drop what happened up to a remove or clear."""
        self.adds = {at: units for at, units in self.adds.items() if at > until}
        if self.add_before and self.add_before <= until:
            self.add_before = None
        if self.last_set and self.last_set <= until:
            self.last_set = None

    def apply(self, op: str, at: tuple, units: int) -> None:
        if self.removed and at <= self.removed:
            return
        if op == "remove":
            self.removed = at
            self.forget(at)
        elif op == "add" and self.last_set and at < self.last_set:
            self.add_before = max(self.add_before or at, at)
        elif op == "add":
            self.adds[at] = units
        elif op == "set" and (not self.last_set or at > self.last_set):
            self.add_before = max((a for a in self.adds if a < at), default=self.add_before)
            self.adds = {a: n for a, n in self.adds.items() if a > at}
            self.last_set, self.units = at, units

    def quantity(self) -> int:
        """Units in the cart; 0 if the product isn't in it. A quantity set before any add is ignored."""
        in_cart = self.last_set and self.add_before
        return min((max(1, self.units) if in_cart else 0) + sum(self.adds.values()), MOST_UNITS)


class Cart:
    """What is kept of one customer's events, and how often the cart was published."""

    def __init__(self, kept: str | None = None):
        self.version, cleared, lines = json.loads(kept) if kept else (0, None, {})
        self.cleared = cleared and tuple(cleared)
        self.lines = {code: CartLine(*line) for code, line in lines.items()}

    def stored(self) -> str:
        return json.dumps([self.version, self.cleared, {code: line.stored() for code, line in self.lines.items()}])

    def apply(self, op: str, at: tuple, code: str, units: int) -> None:
        if self.cleared and at <= self.cleared:
            return
        if op == "clear":
            self.cleared = at
            for line in self.lines.values():
                line.forget(at)
            self.lines = {c: x for c, x in self.lines.items() if x.adds or x.last_set or (x.removed and x.removed > at)}
        else:
            self.lines.setdefault(code, CartLine()).apply(op, at, units)


def update_carts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply new events to the kept ones of a group of customers; yield the carts of those
    who have any, with one row without a product for each empty cart.

    The state has a line of text per customer; only those with new events are parsed.
    """
    kept = dict(line.split(" ", 1) for line in state.get[0].split("\n")) if state.exists else {}
    carts: dict[int, Cart] = {}
    for batch in batches:
        columns = ["customerNumber", "at", "event", "op", "productCode", "units"]
        for customer, when, event, op, code, units in zip(*(batch[c] for c in columns)):
            cart = carts.get(customer)
            if cart is None:
                cart = carts[customer] = Cart(kept.get(str(customer)))
            cart.apply(op, (int(when), int(event)), code, int(units))
    rows = []
    for customer, cart in carts.items():
        cart.version += 1
        kept[str(customer)] = cart.stored()
        lines = [(code, n) for code, line in cart.lines.items() if (n := line.quantity())]
        rows += [(customer, cart.version, code, n) for code, n in lines or [(None, 0)]]
    state.update(("\n".join(f"{customer} {text}" for customer, text in kept.items()),))
    numbers, versions, codes, units = zip(*rows)
    yield pd.DataFrame({"customerNumber": numbers, "version": versions, "productCode": pd.Series(codes, dtype=object), "quantity": units})


def follow_carts(events: DataFrame, products: DataFrame) -> DataFrame:
    """The carts that each micro-batch of ``events`` changes.

    Adds of unknown products, of no units or of more than the stock are left
    out, as are events without a customer and, but for clears, without a product.
    """
    known = products.select("productCode", "quantityInStock")
    units = parse_quantity("quantity")
    counts = (F.when(F.col("op") == "add", (units > 0) & (units <= F.col("quantityInStock")))
              .otherwise(F.col("op").isin("set", "remove", "clear")))
    usable = F.col("customerNumber").isNotNull() & ((F.col("op") == "clear") | F.col("productCode").isNotNull())
    kept = (events.where(usable).join(known, "productCode", "left").where(counts)
            .select("customerNumber", "op", "productCode", units.cast("string").alias("units"),
                    F.coalesce(F.unix_micros("event_ts"), F.lit(EARLIEST)).alias("at"),
                    F.coalesce("event_id", F.lit(EARLIEST)).alias("event")))
    kept = kept.withColumn("customers", F.pmod(F.xxhash64("customerNumber"), F.lit(CUSTOMER_GROUPS)))
    lines = kept.groupBy("customers").applyInPandasWithState(
        update_carts, LINES, "kept string", "append", GroupStateTimeout.NoTimeout)
    # The rows of this operator must pass a projection before they are shuffled.
    lines = lines.withColumn("quantity", F.nullif("quantity", F.lit(0)))
    named = products.select("productCode", "productName", selling_price().alias("price"))
    return lines.join(named, "productCode", "left").select("customerNumber", "version", "productCode", "quantity", "productName", "price")


def start_cart_stream(spark: SparkSession, events_path: str, products: DataFrame, out_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the job, or go on where it stopped in ``out_dir``; returns the ``StreamingQuery``."""
    reader = spark.readStream.schema(SCHEMAS["cart_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if events_path.endswith(".parquet"):
        # A single stored file: a one-file glob lets the file source list it.
        events_path = events_path[:-1] + "[t]"
    writer = (follow_carts(reader.parquet(events_path), products).writeStream.format("parquet").outputMode("append")
              .option("path", os.path.join(out_dir, "carts")).option("checkpointLocation", os.path.join(out_dir, "checkpoint")))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current carts: of each customer, the lines of the highest version."""
    lines = spark.read.schema(CARTS).parquet(os.path.join(out_dir, "carts"))
    newest = lines.groupBy("customerNumber").agg(F.max("version").alias("version"))
    return (lines.join(newest, ["customerNumber", "version"]).where(F.col("productCode").isNotNull())
            .select("customerNumber", "productCode", "productName", "price", "quantity"))


def compare_carts(carts: DataFrame, others: DataFrame) -> DataFrame:
    """Every line of either, with the values of ``carts`` and whether both have it with equal ones (``same``)."""
    key, values = ["customerNumber", "productCode"], ["productName", "price", "quantity"]
    a = carts.select(*key, F.struct(*values).alias("a"))
    b = others.select(*key, F.struct(*values).alias("b"))
    return a.join(b, key, "full").select(*key, "a.*", (F.col("a").isNotNull() & F.col("a").eqNullSafe(F.col("b"))).alias("same"))


def cart_state_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the cart stream over the stored events until caught up; return the carts."""
    out = out_dir or fresh_output_dir(spark, "cart_stream")
    start_cart_stream(spark, table_path(data_dir, "cart_events"), read_table(spark, data_dir, "products"), out).awaitTermination()
    return read_carts(spark, out)
