"""Small hand-built inputs checked against brute-force versions and exact
round trips. All names, codes and values below are made up for the tests."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from salesframe.functions.ranking import positions
from salesframe.operators import changes, quality, sales
from salesframe.plans import shop
from salesframe.sources.schemas import SCHEMAS
from salesframe.sources.sink import TableExists, write_table
from salesframe.sources.tables import Tables


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _fold(events, stock, names):
    """Plain sequential fold of cart events, one event at a time."""
    def qty(raw):
        if raw is None:
            return 1
        try:
            return int(raw)
        except ValueError:
            return 1
    carts_ = {}
    for e in sorted(set(events), key=lambda e: (e[1], e[0])):
        event_id, ts, cust, code, op, raw = e
        cart = carts_.setdefault(cust, {})
        if op == "clear":
            cart.clear()
        elif op == "remove":
            cart.pop(code, None)
        elif op == "add":
            q = qty(raw)
            if code in stock and 0 < q <= stock[code]:
                cart[code] = cart.get(code, 0) + q
        elif op == "set" and code in cart:
            cart[code] = max(qty(raw), 1)
    return {(c, p): q for c, cart in carts_.items() for p, q in cart.items()}


def test_positions_match_sorted_order(spark):
    rows = [(i % 3 if i % 10 else 0, (i * 37) % 11, i) for i in range(300)]
    df = spark.createDataFrame(rows, "g long, v long, id long")
    got = {r.id: r.position for r in positions(df, ["v", "id"], group=["g"]).collect()}
    for g in {r[0] for r in rows}:
        part = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        assert [got[r[2]] for r in part] == list(range(1, len(part) + 1))
    flat = {r.id: r.position for r in positions(df, [F.col("v").desc(), "id"]).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert [flat[r[2]] for r in order] == list(range(1, len(rows) + 1))


def _fixture(spark):
    offices = [("1", "Alder", "p", "a", None, None, "X", "1", "NA"),
               ("2", "Birch", "p", "a", None, None, "X", "1", "NA"),
               ("3", "Cedar", "p", "a", None, None, "X", "1", "NA")]
    employees = [(1, "M", "A", "x", "e", "1", None, "Sales Manager"),
                 (2, "R", "B", "x", "e", "1", 1, "Sales Rep"),
                 (3, "R", "C", "x", "e", "1", 2, "Sales Rep"),
                 (4, "R", "D", "x", "e", "2", 1, "Sales Rep")]
    customers = [(10, "c10", "l", "f", "1", "a", None, 1, 2, None),
                 (11, "c11", "l", "f", "2", "a", None, 1, 3, None),
                 (12, "c12", "l", "f", "3", "a", None, 1, None, None),
                 (13, "c13", "l", "f", "4", "a", None, None, 4, None)]
    products = [("K1", "box", "Kites", "s", "v", "d", 10, 60.0, 100.0),
                ("K2", "Delta", "Kites", "s", "v", "d", 10, 20.0, 50.0),
                ("T1", "spinner", "Tops", "s", "v", "d", 10, 5.0, 10.0),
                ("Y1", "looper", "Yoyos", "s", "v", "d", 10, 1.0, 2.0)]
    d = dt.date
    heads = [(100, d(2004, 1, 1), d(2004, 1, 8), None, "Shipped", None, 10),
             (101, d(2004, 6, 1), d(2004, 6, 8), None, "Cancelled", None, 10),
             (102, d(2004, 7, 1), d(2004, 7, 8), None, "Shipped", None, 12),
             (103, d(2005, 1, 1), d(2005, 1, 8), None, "Shipped", None, 13),
             (104, d(2003, 12, 31), d(2004, 1, 7), None, "In Process", None, 10)]
    lines = [(1, 100, "K1", 8, 100.0, 1), (2, 100, "K2", 4, 50.0, 2), (3, 101, "T1", 20, 10.0, 1),
             (4, 102, "K1", 2, 100.0, 1), (5, 103, "K2", 12, 50.0, 1),
             (1, 100, "K1", 8, 100.0, 1)]  # a line stored twice
    from decimal import Decimal
    pays = [(10, "CHK01", d(2004, 1, 1), Decimal("300.00")),
            (10, "CHK02", d(2004, 1, 1), Decimal("100.00")),
            (11, "CHK03", d(2004, 1, 1), Decimal("50.00")),
            (13, "CHK04", d(2004, 1, 1), Decimal("600.00"))]
    return Tables(spark, None, {
        "offices": _frame(spark, "offices", offices),
        "employees": _frame(spark, "employees", employees),
        "customers": _frame(spark, "customers", customers),
        "locations": _frame(spark, "locations", [(1, "Alder", None, None, "X")]),
        "productlines": _frame(spark, "productlines", [("Kites", None, None, None),
                                                       ("Tops", None, None, None),
                                                       ("Yoyos", None, None, None)]),
        "products": _frame(spark, "products", products),
        "order_headers": _frame(spark, "order_headers", heads),
        "orderdetails": _frame(spark, "orderdetails", lines),
        "payments": _frame(spark, "payments", pays),
        "employee_reports": _frame(spark, "employee_reports", []),
    })


def test_change_guards(spark):
    t = _fixture(spark)
    now = dt.datetime(2005, 6, 1, 12, 0)
    posts = spark.createDataFrame([
        (1, now, "customer_erase", None, 1, "11", []),
        (2, now, "customer_erase", None, 1, "10", []),
        (3, now, "customer_erase", None, 1, "11", []),
        (4, now, "office_delete", None, 1, "3", []),
        (5, now, "office_delete", None, 1, "1", []),
        (6, now, "rep_offboard", None, 1, "2", []),
        (7, now, "rep_offboard", None, 1, "4", []),
    ], SCHEMAS["form_posts"])
    t = t.replace(form_posts=posts)
    erase = {r.post_id: r.applied for r in changes.erase_customers(t).outcomes.collect()}
    assert erase == {1: True, 2: False, 3: False}
    offices = {r.post_id: (r.applied, r.headcount)
               for r in changes.delete_offices(t).outcomes.collect()}
    assert offices == {4: (True, 0), 5: (False, 3)}
    off = changes.offboard_reps(t)
    res = {r.post_id: (r.applied, r.successor, r.customers_moved) for r in off.outcomes.collect()}
    assert res == {6: (True, 3, 1), 7: (False, None, None)}
    moved = {r.customerNumber: r.salesRepEmployeeNumber
             for r in off.tables["customers"].collect()}
    assert moved[10] == 3
    boss = {r.employeeNumber: r.reportsTo for r in off.tables["employees"].collect()}
    assert 2 not in boss and boss[3] is None


def test_validators_report_every_rule(spark):
    t = _fixture(spark)
    now = dt.datetime(2005, 6, 1)
    fields = [("productCode", " K1 "), ("productName", "x" * 71), ("productLine", "kites "),
              ("productScale", "1:10"), ("productVendor", "v"), ("productDescription", "d"),
              ("quantityInStock", "1_000"), ("buyPrice", "nan"), ("MSRP", "5")]
    posts = spark.createDataFrame([(1, now, "product_create", None, 1, None, fields),
                                   (2, now, "product_create", None, 1, None, [])],
                                  SCHEMAS["form_posts"])
    out = {r.post_id: r.errors for r in
           quality.validate_products(t.replace(form_posts=posts)).collect()}
    assert out[1] == ["too_long:productName", "bad_stock", "bad_buy_price", "code_taken"]
    assert out[2] == [f"required:{n}" for n in quality.PRODUCT_FIELDS]


def test_write_table_round_trip_and_refusal(spark):
    folder = tempfile.mkdtemp(prefix="salesframe-test-")
    df = spark.createDataFrame([(i, f"v{i}") for i in range(50)] * 2, "k long, v string")
    path = os.path.join(folder, "t")
    assert write_table(df, path) == 100
    back = spark.read.parquet(path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    try:
        write_table(df, path)
        raise AssertionError("an existing folder must be refused")
    except TableExists:
        pass


def test_constraint_counts_on_odd_rows(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    fk = {(r.child_table, r.child_column): r.orphan_rows
          for r in quality.check_foreign_keys(t).collect()}
    assert len(fk) == 10
    details = t.orderdetails
    orphans = details.filter(F.col("productCode").isNotNull()).join(
        t.products, "productCode", "left_anti").count()
    assert fk[("orderdetails", "productCode")] == orphans
    rules = {(r.table_name, r.rule): r.violating_rows
             for r in quality.check_constraints(t).collect()}
    dup = details.groupBy("orderDetailsNumber").count().filter("count > 1") \
        .agg(F.sum("count")).first()[0] or 0
    assert rules.get(("orderdetails", "pk"), 0) == dup


def test_more_order_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(sales, "LINES_IN_PART", 10)
    lines = _frame(spark, "orderdetails", [(n, n // 4, "A", 1, 1.0, n % 4) for n in range(800)] * 2)
    found = sales.distinct_lines(lines)
    assert found.count() == 800
    assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 80


def _counted(df):
    """``df`` and a count of its rows that goes up each time they are read."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    return df.mapInArrow(count, df.schema), read


def _shop(spark, posts=()):
    now = dt.datetime(2005, 6, 1, 12, 0)
    events = [(n, now + dt.timedelta(minutes=n), now, 10 + n % 2, f"P{n % 3}", "add", "1") for n in range(60)]
    events, read = _counted(_frame(spark, "cart_events", events))
    products = [(f"P{n}", f"name {n}", "L", "1:10", "V", "d", 100, 1.0, 2.0) for n in range(3)]
    t = _fixture(spark).replace(cart_events=events, products=_frame(spark, "products", products),
                                form_posts=_frame(spark, "form_posts", list(posts)))
    return t, read


def test_checkouts_take_what_earlier_ones_left_and_read_events_little(spark):
    now = dt.datetime(2005, 6, 1, 12, 0)
    posts = [(n, now + dt.timedelta(minutes=at), "cart_checkout", who, None, None, [])
             for n, at, who in [(1, 29, 10), (2, 29, 10), (3, 90, 10), (4, 5, 12)]]
    t, read = _shop(spark, posts)
    change = changes.place_orders(t)
    got = {r.post_id: (r.applied, r.line_count) for r in change.outcomes.collect()}
    assert got == {1: (True, 3), 2: (False, None), 3: (True, 3), 4: (False, None)}
    old = {r.orderNumber for r in t.order_headers.collect()}
    lines = change.tables["orderdetails"].where(~F.col("orderNumber").isin(old)).groupBy("orderNumber").agg(F.sum("quantityOrdered"))
    assert sorted(r[1] for r in lines.collect()) == [15, 15]
    assert read.value <= 2 * 60


def test_open_carts_are_worked_out_once(spark):
    t, read = _shop(spark)
    for made in shop.cart_orders(t, "2006-01-02"):
        made.collect()
    assert read.value <= 2 * 60
