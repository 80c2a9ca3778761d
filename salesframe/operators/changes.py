"""Guarded bulk changes: a day's form posts applied as one set-based batch.

Each change takes the tables and the form posts and returns a ``Change``:
per-request ``outcomes`` (applied or not, plus details) and the changed
tables. Requests are meant to apply one by one in (posted_at, post_id) order,
a rejected request changing nothing; the jobs reproduce that order with keyed
aggregates instead of a loop:

* inserts of one key (or one phone, one check number): the first valid
  request wins, later ones see the key as taken;
* updates of one row: every valid request applies, the last one's values stay;
* deletes of one row: the first valid request deletes it, later ones find
  nothing;
* new keys continue from the table's maximum in request order (``allocate``).

Parquet files are immutable, so there are three primitives: append
(``unionByName``), patch (left join, then keep old values where unmatched) and
remove (``left_anti`` join). Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field as dc_field

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions.exprs import (
    ORDER_STATUSES, ascii_decimal, ascii_integer, fold_key, is_manager, is_rep, stated_quantity,
    utc_date,
)
from salesframe.functions.forms import error_array, posts_of, target_number, with_fields
from salesframe.functions.ranking import positions
from salesframe.operators import quality
from salesframe.operators.carts import cart_lines
from salesframe.operators.customers import _balances
from salesframe.session import stored
from salesframe.sources.schemas import SCHEMAS
from salesframe.sources.tables import Tables


@dataclass
class Change:
    """Per-request outcomes and the tables as they stand after the batch."""
    outcomes: DataFrame
    tables: dict[str, DataFrame] = dc_field(default_factory=dict)


def _requests(t: Tables, form: str | Sequence[str], posts: DataFrame | None = None) -> DataFrame:
    forms = [form] if isinstance(form, str) else list(form)
    return posts_of(posts if posts is not None else t.form_posts, forms)


def _seq() -> list[Column]:
    return [F.col("posted_at").asc(), F.col("post_id").asc()]


def _first_per_key(df: DataFrame, keys: Sequence[str | Column], eligible: Column,
                   name: str = "_first") -> DataFrame:
    """Flag, among ``eligible`` rows sharing ``keys``, the earliest request.

    The earliest (posted_at, post_id) per key is a partial aggregate joined
    back, so a key claimed by many requests stays spread over tasks.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    cand = df.filter(eligible).select(*[c.alias(f"_k{i}") for i, c in enumerate(key_cols)],
                                      F.struct("posted_at", "post_id").alias("_o"))
    firsts = cand.groupBy(*[f"_k{i}" for i in range(len(key_cols))]).agg(
        F.min("_o").alias("_min_o"))
    cond = [key_cols[i].eqNullSafe(firsts[f"_k{i}"]) for i in range(len(key_cols))]
    out = df.join(firsts, cond, "left")
    flag = F.coalesce(eligible & (F.struct("posted_at", "post_id") == F.col("_min_o")),
                      F.lit(False))
    return out.withColumn(name, flag).drop("_min_o", *[f"_k{i}" for i in range(len(key_cols))])


def _last_per_key(df: DataFrame, key: str) -> DataFrame:
    """The latest request per key among ``df`` (one row per key)."""
    latest = df.groupBy(key).agg(F.max(F.struct("posted_at", "post_id")).alias("_max_o"))
    return (df.join(latest, key)
            .filter(F.struct("posted_at", "post_id") == F.col("_max_o")).drop("_max_o"))


def allocate(df: DataFrame, existing: DataFrame, key: str, base: int,
             name: str) -> DataFrame:
    """New keys for ``df``'s rows in (posted_at, post_id) order: the k-th gets
    max(existing key) + k, or base - 1 + k on an empty table."""
    top = existing.agg(F.coalesce(F.max(key), F.lit(base - 1)).cast("long").alias("_top"))
    ranked = positions(df, _seq(), name="_k")
    return (ranked.crossJoin(F.broadcast(top))
            .withColumn(name, F.col("_top") + F.col("_k")).drop("_top", "_k"))


def _patch(table: DataFrame, updates: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Replace ``cols`` of matched rows (``updates`` holds one row per key)."""
    upd = updates.select(F.col(key).alias("_pk"), *[F.col(c).alias(f"_new_{c}") for c in cols],
                         F.lit(True).alias("_hit"))
    out = table.join(upd, table[key] == upd["_pk"], "left")
    sel = [F.when(F.col("_hit"), F.col(f"_new_{c.name}")).otherwise(F.col(c.name))
           .cast(c.dataType).alias(c.name) if c.name in cols else F.col(c.name)
           for c in table.schema.fields]
    return out.select(*sel)


def _typed(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table]])


def _outcome(df: DataFrame, applied: Column, *extra: Column | str) -> DataFrame:
    return df.select("post_id", F.coalesce(applied, F.lit(False)).alias("applied"), *extra)


def _exists(df: DataFrame, table: DataFrame, left_key: Column, right_key: str,
            name: str = "_exists") -> DataFrame:
    keys = table.select(F.col(right_key).alias("_ek")).distinct().withColumn(name, F.lit(True))
    return (df.join(keys, left_key == keys["_ek"], "left").drop("_ek")
            .withColumn(name, F.coalesce(F.col(name), F.lit(False))))


# ------------------------------------------------------------- locations ---

def _loc_key(city: Column, country: Column) -> Column:
    return F.struct(fold_key(city).alias("c"), fold_key(country).alias("n"))


def _resolve(t: Tables, req: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve (f_city, f_country) of eligible requests (``_want``) to a
    locationID, creating one location per new key for its first request.

    Returns (requests with ``locationID`` and ``created``, new location rows).
    """
    blank = (F.coalesce(F.col("state"), F.lit("")) == "") & \
        (F.coalesce(F.col("postalCode"), F.lit("")) == "")
    known = (locations.filter(blank)
             .groupBy(_loc_key(F.col("city"), F.col("country")).alias("_lk"))
             .agg(F.min("locationID").alias("_known_id")))
    req = req.withColumn("_lk", _loc_key(F.col("f_city"), F.col("f_country")))
    req = req.join(known, "_lk", "left")
    req = _first_per_key(req, ["_lk"], F.col("_want") & F.col("_known_id").isNull(), "_creates")
    creators = allocate(req.filter("_creates"), locations, "locationID", 1, "_new_id")
    new_ids = creators.select("_lk", "_new_id")
    req = req.join(new_ids, "_lk", "left")
    loc_id = F.when(F.col("_want"), F.coalesce("_known_id", "_new_id"))
    req = req.withColumn("locationID", loc_id).withColumn(
        "created", F.coalesce(F.col("_creates"), F.lit(False)))
    new_rows = creators.select(F.col("_new_id").alias("locationID"), F.col("f_city").alias("city"),
                               F.lit("").alias("state"), F.lit("").alias("postalCode"),
                               F.col("f_country").alias("country"))
    return req.drop("_lk", "_known_id", "_new_id", "_creates"), _typed(new_rows, "locations")


def resolve_locations(t: Tables) -> Change:
    """Get or create the location of each signup or profile request (city and
    country; state and postal code blank). Requests lacking either are rejected."""
    req = with_fields(_requests(t, ["customer_signup", "customer_profile"]), ["city", "country"])
    req = req.withColumn("_want", (F.col("f_city") != "") & (F.col("f_country") != ""))
    req, new_rows = _resolve(t, req, t.locations)
    out = _outcome(req, F.col("_want"), "locationID", "created")
    return Change(out, {"locations": t.locations.unionByName(new_rows)})


# ------------------------------------------------------------- customers ---

def insert_customers(t: Tables) -> Change:
    """Create customers from valid signup requests (phone unique, also within
    the batch), with a resolved location and the next customer number."""
    req = quality.customer_requests(t, ["customer_signup"])
    valid = F.size(error_array(quality.customer_rules(F.lit(False)))) == 0
    req = req.withColumn("_valid", valid)
    req = _first_per_key(req, [F.col("f_phone")], F.col("_valid"), "_ok")
    req = req.withColumn("_want", F.col("_ok"))
    req, new_locs = _resolve(t, req, t.locations)
    new = allocate(req.filter("_ok"), t.customers, "customerNumber", 1, "customerNumber")
    rows = new.select("customerNumber", F.col("f_customerName").alias("customerName"),
                      F.col("f_contactLastName").alias("contactLastName"),
                      F.col("f_contactFirstName").alias("contactFirstName"),
                      F.col("f_phone").alias("phone"), F.col("f_addressLine1").alias("addressLine1"),
                      F.lit(None).alias("addressLine2"), "locationID",
                      F.lit(None).alias("salesRepEmployeeNumber"), F.lit(None).alias("creditLimit"))
    out = req.select("post_id", "_ok").join(new.select("post_id", "customerNumber"), "post_id",
                                            "left")
    return Change(_outcome(out, F.col("_ok"), "customerNumber"),
                  {"customers": t.customers.unionByName(_typed(rows, "customers")),
                   "locations": t.locations.unionByName(new_locs)})


def erase_customers(t: Tables) -> Change:
    """Erase customers who owe nothing (balance rounded to cents ≤ 0), with
    every stored copy of their order lines, their orders and payments."""
    req = _requests(t, "customer_erase").withColumn("_cust", target_number())
    req = _exists(req, t.customers, F.col("_cust"), "customerNumber")
    bal = _balances(t).select(F.col("customerNumber").alias("_bc"), "_balance")
    req = req.join(bal, F.col("_cust") == F.col("_bc"), "left")
    owes = F.coalesce(F.round("_balance", 2) > 0, F.lit(False))
    req = _first_per_key(req, ["_cust"], F.col("_exists") & ~owes, "_ok")
    gone = req.filter("_ok").select(F.col("_cust").alias("customerNumber")).distinct()
    orders = t.order_headers.join(gone, "customerNumber", "left_semi")
    order_keys = orders.select("orderNumber", "customerNumber")
    lines_n = (t.orderdetails.join(order_keys, "orderNumber")
               .groupBy("customerNumber").agg(F.count(F.lit(1)).alias("_l")))
    orders_n = orders.groupBy("customerNumber").agg(F.count(F.lit(1)).alias("_o"))
    pays_n = (t.payments.join(gone, "customerNumber", "left_semi")
              .groupBy("customerNumber").agg(F.count(F.lit(1)).alias("_p")))
    counts = (gone.join(lines_n, "customerNumber", "left").join(orders_n, "customerNumber", "left")
              .join(pays_n, "customerNumber", "left")
              .withColumnRenamed("customerNumber", "_cust"))
    out = req.select("post_id", "_ok", "_cust").join(counts, "_cust", "left")
    n = lambda c: F.when(F.col("_ok"), F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("long")
    outcomes = _outcome(out, F.col("_ok"), n("_l").alias("lines_deleted"),
                        n("_o").alias("orders_deleted"), n("_p").alias("payments_deleted"))
    return Change(outcomes, {
        "customers": t.customers.join(gone, "customerNumber", "left_anti"),
        "order_headers": t.order_headers.join(gone, "customerNumber", "left_anti"),
        "orderdetails": t.orderdetails.join(orders.select("orderNumber"), "orderNumber",
                                            "left_anti"),
        "payments": t.payments.join(gone, "customerNumber", "left_anti")})


# -------------------------------------------------------------- products ---

def _line_spelling(t: Tables) -> DataFrame:
    return F.broadcast(t.productlines.groupBy(fold_key("productLine").alias("_lk2"))
                       .agg(F.min("productLine").alias("_line_spelt")))


def _product_values(df: DataFrame) -> list[Column]:
    return [F.col("f_productName").alias("productName"),
            F.col("_line_spelt").alias("productLine"),
            F.col("f_productScale").alias("productScale"),
            F.col("f_productVendor").alias("productVendor"),
            F.col("f_productDescription").alias("productDescription"),
            ascii_integer(F.col("f_quantityInStock")).cast("smallint").alias("quantityInStock"),
            ascii_decimal(F.col("f_buyPrice")).cast("double").alias("buyPrice"),
            ascii_decimal(F.col("f_MSRP")).cast("double").alias("MSRP")]


def insert_products(t: Tables) -> Change:
    """Add products from valid create requests (code unique, also within the
    batch); the line is stored as spelt in the product-line table."""
    req = quality.product_requests(t, ["product_create"])
    stock_fits = ascii_integer(F.col("f_quantityInStock")).between(0, 32767)
    valid = (F.size(error_array(quality.product_rules(F.lit(False)))) == 0) & \
        F.coalesce(stock_fits, F.lit(False))
    req = _first_per_key(req, [fold_key(F.col("f_productCode"))], valid, "_ok")
    req = req.join(_line_spelling(t), fold_key(F.col("f_productLine")) == F.col("_lk2"), "left")
    rows = req.filter("_ok").select(F.col("f_productCode").alias("productCode"),
                                    *_product_values(req))
    return Change(_outcome(req, F.col("_ok"), F.when(F.col("_ok"), F.col("f_productCode"))
                           .alias("productCode")),
                  {"products": t.products.unionByName(_typed(rows, "products"))})


def update_products(t: Tables) -> Change:
    """Replace all non-key product columns from valid edit requests of existing
    products; the last applied edit of a product stays."""
    req = quality.product_requests(t, ["product_edit"])
    req = _exists(req, t.products, F.col("target"), "productCode")
    stock_fits = ascii_integer(F.col("f_quantityInStock")).between(0, 32767)
    ok = (F.size(error_array(quality.product_rules(F.lit(True)))) == 0) & F.col("_exists") & \
        F.coalesce(stock_fits, F.lit(False))
    req = req.withColumn("_ok", ok).join(
        _line_spelling(t), fold_key(F.col("f_productLine")) == F.col("_lk2"), "left")
    last = _last_per_key(req.filter("_ok").withColumn("productCode", F.col("target")),
                         "productCode")
    upd = last.select("productCode", *_product_values(last))
    cols = [c for c in SCHEMAS["products"].fieldNames() if c != "productCode"]
    return Change(_outcome(req, F.col("_ok")),
                  {"products": _patch(t.products, upd, "productCode", cols)})


def delete_products(t: Tables) -> Change:
    """Delete products and, by cascade, every stored order line of them."""
    req = _requests(t, "product_delete")
    req = _exists(req, t.products, F.col("target"), "productCode")
    req = _first_per_key(req, ["target"], F.col("_exists"), "_ok")
    gone = req.filter("_ok").select(F.col("target").alias("productCode"))
    lines = (t.orderdetails.join(gone, "productCode", "left_semi").groupBy("productCode")
             .agg(F.count(F.lit(1)).alias("_n")))
    out = req.join(lines, req["target"] == lines["productCode"], "left")
    outcomes = _outcome(out, F.col("_ok"), F.when(F.col("_ok"), F.coalesce("_n", F.lit(0)))
                        .otherwise(0).cast("long").alias("lines_deleted"))
    return Change(outcomes, {
        "products": t.products.join(gone, "productCode", "left_anti"),
        "orderdetails": t.orderdetails.join(gone, "productCode", "left_anti")})


# --------------------------------------------------------------- offices ---

def _office_row(df: DataFrame) -> list[Column]:
    empty_null = lambda c: F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c))
    return [F.col("f_phone").alias("phone"), F.col("f_addressLine1").alias("addressLine1"),
            empty_null("f_addressLine2").alias("addressLine2"),
            empty_null("f_state").alias("state"), F.col("f_postalCode").alias("postalCode"),
            F.col("f_territory").alias("territory")]


def insert_offices(t: Tables) -> Change:
    """Add offices from valid add requests (code unique, also within the batch)."""
    req = quality.office_requests(t, posts_of(t.form_posts, ["office_add"]))
    valid = F.size(error_array(quality.office_rules())) == 0
    req = _first_per_key(req, ["f_officeCode"], valid, "_ok")
    rows = req.filter("_ok").select(F.col("f_officeCode").alias("officeCode"),
                                    F.col("f_city").alias("city"), *_office_row(req),
                                    F.col("f_country").alias("country"))
    return Change(_outcome(req, F.col("_ok")),
                  {"offices": t.offices.unionByName(_typed(rows, "offices"))})


def update_offices(t: Tables) -> Change:
    """Edit office contact and address fields; city and country never change."""
    req = quality.office_requests(t, posts_of(t.form_posts, ["office_edit"]))
    req = _exists(req, t.offices, F.col("target"), "officeCode")
    ok = (F.size(error_array(quality.office_rules())) == 0) & F.col("_exists")
    req = req.withColumn("_ok", ok)
    last = _last_per_key(req.filter("_ok").withColumn("officeCode", F.col("target")),
                         "officeCode")
    upd = last.select("officeCode", *_office_row(last))
    cols = ["phone", "addressLine1", "addressLine2", "state", "postalCode", "territory"]
    return Change(_outcome(req, F.col("_ok")),
                  {"offices": _patch(t.offices, upd, "officeCode", cols)})


def delete_offices(t: Tables) -> Change:
    """Delete offices without staff; refusals report the headcount."""
    req = _requests(t, "office_delete")
    req = _exists(req, t.offices, F.col("target"), "officeCode")
    staff = t.employees.groupBy("officeCode").agg(F.count(F.lit(1)).alias("_staff"))
    req = req.join(staff, req["target"] == staff["officeCode"], "left").drop("officeCode")
    headcount = F.coalesce(F.col("_staff"), F.lit(0)).cast("long")
    req = _first_per_key(req, ["target"], F.col("_exists") & (headcount == 0), "_ok")
    # A later request for an office deleted earlier finds no office.
    deleted_before = F.col("_exists") & (headcount == 0) & ~F.col("_ok")
    head = F.when(F.col("_exists") & ~deleted_before, headcount)
    gone = req.filter("_ok").select(F.col("target").alias("officeCode"))
    return Change(_outcome(req, F.col("_ok"), head.alias("headcount")),
                  {"offices": t.offices.join(gone, "officeCode", "left_anti")})


# ----------------------------------------------------------------- staff ---

HIRE_FIELDS = ["firstName", "lastName", "extension", "email", "officeCode"]


def hire_reps(t: Tables) -> Change:
    """Managers hire sales reps who report to them, with the next employee number."""
    req = with_fields(_requests(t, "employee_hire"), HIRE_FIELDS, strip=False)
    managers = t.employees.filter(is_manager()).select(
        F.col("employeeNumber").alias("_mgr"), F.lit(True).alias("_is_mgr"))
    req = req.join(managers, req["employeeNumber"] == managers["_mgr"], "left")
    filled = F.lit(True)
    for name in HIRE_FIELDS:
        filled = filled & (F.col(f"f_{name}") != "")
    req = req.withColumn("_ok", F.coalesce(F.col("_is_mgr"), F.lit(False)) & filled)
    new = allocate(req.filter("_ok"), t.employees, "employeeNumber", 1001, "_new")
    rows = new.select(F.col("_new").alias("employeeNumber"),
                      F.col("f_lastName").alias("lastName"), F.col("f_firstName").alias("firstName"),
                      F.col("f_extension").alias("extension"), F.col("f_email").alias("email"),
                      F.col("f_officeCode").alias("officeCode"),
                      F.col("employeeNumber").alias("reportsTo"),
                      F.lit("Sales Rep").alias("jobTitle"))
    out = req.select("post_id", "_ok").join(new.select("post_id", "_new"), "post_id", "left")
    return Change(_outcome(out, F.col("_ok"), F.col("_new").alias("employeeNumber")),
                  {"employees": t.employees.unionByName(_typed(rows, "employees"))})


def update_employee_emails(t: Tables) -> Change:
    """Change employees' email addresses (the value as given, not stripped)."""
    req = with_fields(_requests(t, "employee_email"), ["email"], strip=False) \
        .withColumn("_emp", target_number())
    req = _exists(req, t.employees, F.col("_emp"), "employeeNumber")
    req = req.withColumn("_ok", F.col("_exists") & (F.col("f_email") != ""))
    last = _last_per_key(req.filter("_ok").withColumn("employeeNumber", F.col("_emp")),
                         "employeeNumber").select("employeeNumber", F.col("f_email").alias("email"))
    return Change(_outcome(req, F.col("_ok")),
                  {"employees": _patch(t.employees, last, "employeeNumber", ["email"])})


def append_employee_reports(t: Tables) -> Change:
    """Add staff notes with generated keys, dated at posting time."""
    req = with_fields(_requests(t, "report_note"), ["reportContent"], strip=False)
    req = _exists(req, t.employees, F.col("employeeNumber"), "employeeNumber")
    req = req.withColumn("_ok", F.col("_exists") & (F.col("f_reportContent") != ""))
    new = allocate(req.filter("_ok"), t.employee_reports, "reportId", 1, "_new")
    rows = new.select(F.col("_new").alias("reportId"), "employeeNumber",
                      F.col("f_reportContent").alias("reportContent"),
                      F.col("posted_at").alias("reportDate"))
    out = req.select("post_id", "_ok").join(new.select("post_id", "_new"), "post_id", "left")
    return Change(_outcome(out, F.col("_ok"), F.col("_new").alias("reportId")),
                  {"employee_reports": t.employee_reports.unionByName(
                      _typed(rows, "employee_reports"))})


_OFFBOARD_SCHEMA = ("post_id long, applied boolean, successor long, customers_moved long, "
                    "_rep long, _final long")


def _offboard_office(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one office's offboarding requests in order (runs per office).

    Rows are either reps of the office (kind 'rep', with their customer
    count) or requests (kind 'req', in posting order). Customers of a removed
    rep follow its successor, and again if that successor leaves later.
    """
    reps = pdf[pdf["kind"] == "rep"]
    live = {int(r.rep): int(r.customers) for r in reps.itertuples()}
    heir: dict[int, int] = {}
    out = []
    for r in pdf[pdf["kind"] == "req"].sort_values(["posted_at", "post_id"]).itertuples():
        rep = int(r.rep)
        others = sorted(e for e in live if e != rep)
        if rep not in live or not others:
            out.append((r.post_id, False, None, None, rep, None))
            continue
        succ = others[0]
        moved = live.pop(rep)
        live[succ] += moved
        heir[rep] = succ
        out.append((r.post_id, True, succ, moved, rep, None))
    resolved = []
    for post_id, applied, succ, moved, rep, _ in out:
        final = None
        if applied:
            final = succ
            while final in heir:
                final = heir[final]
        resolved.append((post_id, applied, succ, moved, rep, final))
    return pd.DataFrame(resolved, columns=["post_id", "applied", "successor", "customers_moved",
                                           "_rep", "_final"])


def offboard_reps(t: Tables) -> Change:
    """Remove sales reps, handing their customers to the lowest-numbered rep
    colleague of the same office; notes go, reports lose their manager.

    Requests of one office depend on each other (a colleague may leave
    first), so each office's requests are replayed in order by
    ``applyInPandas``; a group holds only that office's reps and requests.
    """
    req = _requests(t, "rep_offboard").withColumn("rep", target_number())
    emps = t.employees.select(F.col("employeeNumber").alias("rep"), "officeCode", "jobTitle")
    req = req.join(emps, "rep", "left")
    valid_target = F.coalesce(is_rep(), F.lit(False))
    rejected = req.filter(~valid_target).select(
        "post_id", F.lit(False).alias("applied"), F.lit(None).cast("long").alias("successor"),
        F.lit(None).cast("long").alias("customers_moved"))
    counts = (t.customers.groupBy(F.col("salesRepEmployeeNumber").alias("rep"))
              .agg(F.count(F.lit(1)).alias("customers")))
    offices = req.filter(valid_target).select("officeCode").distinct()
    reps = (t.employees.filter(is_rep()).select(F.col("employeeNumber").alias("rep"), "officeCode")
            .join(offices, "officeCode", "left_semi")
            .join(counts, "rep", "left")
            .select("officeCode", F.lit("rep").alias("kind"), "rep",
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    F.lit(None).cast("timestamp").alias("posted_at"),
                    F.lit(None).cast("long").alias("post_id")))
    asks = req.filter(valid_target).select("officeCode", F.lit("req").alias("kind"), "rep",
                                           F.lit(0).cast("long").alias("customers"),
                                           "posted_at", "post_id")
    replay = (reps.unionByName(asks).groupBy("officeCode")
              .applyInPandas(_offboard_office, _OFFBOARD_SCHEMA))
    outcomes = replay.select("post_id", "applied", "successor", "customers_moved") \
        .unionByName(rejected)
    moves = replay.filter("applied").select(F.col("_rep").alias("salesRepEmployeeNumber"),
                                            F.col("_final").alias("_to"))
    gone = moves.select(F.col("salesRepEmployeeNumber").alias("employeeNumber"))
    customers = (t.customers.join(moves, "salesRepEmployeeNumber", "left")
                 .withColumn("salesRepEmployeeNumber",
                             F.coalesce("_to", "salesRepEmployeeNumber")).drop("_to")
                 .select(*SCHEMAS["customers"].fieldNames()))
    employees = t.employees.join(gone, "employeeNumber", "left_anti")
    orphaned = gone.select(F.col("employeeNumber").alias("reportsTo"), F.lit(True).alias("_gone"))
    employees = (employees.join(orphaned, "reportsTo", "left")
                 .withColumn("reportsTo", F.when(F.col("_gone"), F.lit(None))
                             .otherwise(F.col("reportsTo")).cast("long"))
                 .select(*SCHEMAS["employees"].fieldNames()))
    reports = t.employee_reports.join(gone, "employeeNumber", "left_anti")
    return Change(outcomes, {"customers": customers, "employees": employees,
                             "employee_reports": reports})


# ---------------------------------------------------------------- orders ---

def update_order_status(t: Tables) -> Change:
    """Set order statuses to one of the six allowed values (exact spelling)."""
    req = with_fields(_requests(t, "order_status"), ["status"]).withColumn("_o", target_number())
    req = _exists(req, t.order_headers, F.col("_o"), "orderNumber")
    req = req.withColumn("_ok", F.col("_exists") & F.col("f_status").isin(ORDER_STATUSES))
    last = _last_per_key(req.filter("_ok").withColumn("orderNumber", F.col("_o")),
                         "orderNumber").select("orderNumber", F.col("f_status").alias("status"))
    return Change(_outcome(req, F.col("_ok")),
                  {"order_headers": _patch(t.order_headers, last, "orderNumber", ["status"])})


def update_order_comments(t: Tables) -> Change:
    """Replace order comments with the stripped value (empty allowed)."""
    req = with_fields(_requests(t, "order_comment"), ["comments"]).withColumn("_o", target_number())
    req = _exists(req, t.order_headers, F.col("_o"), "orderNumber")
    req = req.withColumn("_ok", F.col("_exists"))
    last = _last_per_key(req.filter("_ok").withColumn("orderNumber", F.col("_o")),
                         "orderNumber").select("orderNumber", F.col("f_comments").alias("comments"))
    return Change(_outcome(req, F.col("_ok")),
                  {"order_headers": _patch(t.order_headers, last, "orderNumber", ["comments"])})


def cancel_orders(t: Tables) -> Change:
    """Customers cancel their own 'In Process' orders; employees cancel any.

    A customer's cancel applies only if no earlier cancel of the order applied
    (after which the status is no longer 'In Process')."""
    req = _requests(t, "order_cancel").withColumn("_o", target_number())
    heads = t.order_headers.select(F.col("orderNumber").alias("_hn"),
                                   F.col("customerNumber").alias("_owner"),
                                   F.col("status").alias("_status"))
    req = req.join(heads, F.col("_o") == F.col("_hn"), "left")
    exists = F.col("_hn").isNotNull()
    by_customer = F.col("customerNumber").isNotNull()
    would = exists & (~by_customer | ((F.col("_owner") == F.col("customerNumber"))
                                      & (F.col("_status") == "In Process")))
    req = _first_per_key(req, ["_o"], F.coalesce(would, F.lit(False)), "_first")
    ok = F.coalesce(would, F.lit(False)) & (~by_customer | F.col("_first"))
    req = req.withColumn("_ok", ok)
    hit = req.filter("_ok").select(F.col("_o").alias("orderNumber")).distinct() \
        .withColumn("status", F.lit("Cancelled"))
    return Change(_outcome(req, F.col("_ok")),
                  {"order_headers": _patch(t.order_headers, hit, "orderNumber", ["status"])})


def _line_requests(t: Tables, form: str) -> DataFrame:
    req = _requests(t, form).withColumn("_line", target_number())
    line_orders = (t.orderdetails.select(F.col("orderDetailsNumber").alias("_ln"),
                                         F.col("orderNumber").alias("_on")).distinct())
    heads = t.order_headers.select(F.col("orderNumber").alias("_on"),
                                   F.col("customerNumber").alias("_owner"),
                                   F.col("status").alias("_status"))
    return (req.join(line_orders, F.col("_line") == F.col("_ln"), "left")
            .join(heads, "_on", "left"))


def update_line_quantities(t: Tables) -> Change:
    """Change quantities of lines of 'In Process' orders (unparsable means 1;
    only positive quantities apply), on every stored copy of the line."""
    req = with_fields(_line_requests(t, "line_quantity"), ["quantity"])
    req = req.withColumn("_qty", stated_quantity("f_quantity"))
    ok = F.col("_ln").isNotNull() & (F.col("_status") == "In Process") & (F.col("_qty") > 0)
    req = req.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    last = _last_per_key(req.filter("_ok").withColumn("orderDetailsNumber", F.col("_line")),
                         "orderDetailsNumber").select("orderDetailsNumber",
                                                      F.col("_qty").alias("quantityOrdered"))
    return Change(_outcome(req, F.col("_ok"), F.col("_qty").alias("quantity")),
                  {"orderdetails": _patch(t.orderdetails, last, "orderDetailsNumber",
                                          ["quantityOrdered"])})


AUTO_CANCEL_COMMENT = "Auto-cancelled: All items removed."


def delete_order_lines(t: Tables) -> Change:
    """Delete lines of 'In Process' orders (a customer only in its own orders);
    an order left without lines becomes 'Cancelled' with a note."""
    req = _line_requests(t, "line_delete")
    may = (F.col("_ln").isNotNull() & (F.col("_status") == "In Process")
           & (F.col("customerNumber").isNull() | (F.col("customerNumber") == F.col("_owner"))))
    req = _first_per_key(req, ["_line"], F.coalesce(may, F.lit(False)), "_ok")
    gone = req.filter("_ok").select(F.col("_line").alias("orderDetailsNumber"))
    lines = t.orderdetails.join(gone, "orderDetailsNumber", "left_anti")
    touched = req.filter("_ok").select(F.col("_on").alias("orderNumber")).distinct()
    emptied = touched.join(lines.select("orderNumber"), "orderNumber", "left_anti")
    # The request that removed an emptied order's last line is its latest applied one.
    last_hits = _last_per_key(req.filter("_ok").withColumn("orderNumber", F.col("_on")),
                              "orderNumber").join(emptied, "orderNumber", "left_semi") \
        .select("post_id", F.lit(True).alias("_emptied"))
    out = req.join(last_hits, "post_id", "left")
    upd = emptied.select("orderNumber", F.lit("Cancelled").alias("status"),
                         F.lit(AUTO_CANCEL_COMMENT).alias("comments"))
    return Change(_outcome(out, F.col("_ok"), F.coalesce(F.col("_emptied"), F.lit(False))
                           .alias("order_cancelled")),
                  {"orderdetails": lines,
                   "order_headers": _patch(t.order_headers, upd, "orderNumber",
                                           ["status", "comments"])})


def purge_cancelled_orders(t: Tables) -> Change:
    """Permanently delete 'Cancelled' orders with every stored line."""
    req = _requests(t, "order_purge").withColumn("_o", target_number())
    heads = t.order_headers.select(F.col("orderNumber").alias("_hn"), F.col("status"))
    req = req.join(heads, F.col("_o") == F.col("_hn"), "left")
    req = _first_per_key(req, ["_o"], F.coalesce(F.col("status") == "Cancelled", F.lit(False)),
                         "_ok")
    gone = req.filter("_ok").select(F.col("_o").alias("orderNumber"))
    counts = (t.orderdetails.join(gone, "orderNumber", "left_semi").groupBy("orderNumber")
              .agg(F.count(F.lit(1)).alias("_n")))
    out = req.join(counts, F.col("_o") == counts["orderNumber"], "left")
    return Change(_outcome(out, F.col("_ok"), F.when(F.col("_ok"), F.coalesce("_n", F.lit(0)))
                           .otherwise(0).cast("long").alias("lines_deleted")),
                  {"order_headers": t.order_headers.join(gone, "orderNumber", "left_anti"),
                   "orderdetails": t.orderdetails.join(gone, "orderNumber", "left_anti")})


# -------------------------------------------------------------- payments ---

def _amount_cents(c: Column) -> Column:
    """A plain ASCII decimal rounded half-up to cents; null if it does not fit
    decimal(10,2)."""
    d = F.round(ascii_decimal(c), 2)
    return F.when(F.abs(d) < F.lit(10 ** 8), d.cast("decimal(10,2)"))


def insert_payments(t: Tables) -> Change:
    """Record valid payments of existing customers, dated on the posting day,
    with check numbers unused by any customer (ignoring case and trailing spaces)."""
    req = with_fields(_requests(t, "payment_create"), ["checkNumber", "amount"])
    req = _exists(req, t.customers, F.col("customerNumber"), "customerNumber")
    req = _exists(req, t.payments.select(fold_key("checkNumber").alias("_ck")),
                  fold_key(F.col("f_checkNumber")), "_ck", "_taken")
    amount = _amount_cents(F.col("f_amount"))
    valid = ((F.size(error_array(quality.payment_rules())) == 0) & F.col("_exists")
             & ~F.col("_taken") & amount.isNotNull())
    req = _first_per_key(req, [fold_key(F.col("f_checkNumber"))], valid, "_ok")
    rows = req.filter("_ok").select("customerNumber", F.col("f_checkNumber").alias("checkNumber"),
                                    utc_date("posted_at").alias("paymentDate"),
                                    amount.alias("amount"))
    return Change(_outcome(req, F.col("_ok")),
                  {"payments": t.payments.unionByName(_typed(rows, "payments"))})


def delete_payments(t: Tables) -> Change:
    """Delete payments by customer and exact check number."""
    req = with_fields(_requests(t, "payment_delete"), ["checkNumber"])
    req = req.withColumn("_cust", target_number())
    pays = t.payments.select(F.col("customerNumber").alias("_pc"),
                             F.col("checkNumber").alias("_ck")).distinct()
    req = req.join(pays, (F.col("_cust") == F.col("_pc"))
                   & (F.col("f_checkNumber") == F.col("_ck")), "left")
    req = _first_per_key(req, ["_ck"], F.col("_ck").isNotNull(), "_ok")
    gone = req.filter("_ok").select(F.col("_ck").alias("checkNumber"),
                                    F.col("_cust").alias("customerNumber"))
    return Change(_outcome(req, F.col("_ok")),
                  {"payments": t.payments.join(gone, ["customerNumber", "checkNumber"],
                                               "left_anti")})


# ------------------------------------------------------------ cascades ---

def cascade_delete(t: Tables) -> Change:
    """Delete offboarded employees and erased customers under the declared rules:
    customer → orders restrict, customer → payments cascade, employee →
    customers' rep and employees' manager set null, employee → notes cascade.

    ``outcomes`` here is one row per (table, action) with the rows affected.
    """
    emp_ids = (_requests(t, "rep_offboard").select(target_number().alias("employeeNumber"))
               .join(t.employees.select("employeeNumber"), "employeeNumber", "left_semi")
               .distinct())
    cust_ids = (_requests(t, "customer_erase").select(target_number().alias("customerNumber"))
                .join(t.customers.select("customerNumber"), "customerNumber", "left_semi")
                .distinct())
    restricted = cust_ids.join(t.order_headers.select("customerNumber"), "customerNumber",
                               "left_semi")
    cust_gone = cust_ids.join(restricted, "customerNumber", "left_anti")
    pays_gone = t.payments.join(cust_gone, "customerNumber", "left_semi")
    notes_gone = t.employee_reports.join(emp_ids, "employeeNumber", "left_semi")
    reps_gone = emp_ids.select(F.col("employeeNumber").alias("salesRepEmployeeNumber"))
    mgrs_gone = emp_ids.select(F.col("employeeNumber").alias("reportsTo"))
    customers = t.customers.join(cust_gone, "customerNumber", "left_anti")
    cust_nulled = customers.join(reps_gone, "salesRepEmployeeNumber", "left_semi")
    employees = t.employees.join(emp_ids, "employeeNumber", "left_anti")
    emp_nulled = employees.join(mgrs_gone, "reportsTo", "left_semi")

    def count(df: DataFrame, table: str, action: str) -> DataFrame:
        return df.agg(F.lit(table).alias("table_name"), F.lit(action).alias("action"),
                      F.count(F.lit(1)).cast("long").alias("rows"))

    summary = (count(cust_gone, "customers", "deleted")
               .unionByName(count(restricted, "customers", "refused"))
               .unionByName(count(pays_gone, "payments", "deleted"))
               .unionByName(count(cust_nulled, "customers", "nulled"))
               .unionByName(count(emp_ids, "employees", "deleted"))
               .unionByName(count(emp_nulled, "employees", "nulled"))
               .unionByName(count(notes_gone, "employee_reports", "deleted"))
               .filter(F.col("rows") > 0))
    new_customers = (customers.join(reps_gone.withColumn("_gone", F.lit(True)),
                                    "salesRepEmployeeNumber", "left")
                     .withColumn("salesRepEmployeeNumber",
                                 F.when(F.col("_gone"), F.lit(None))
                                 .otherwise(F.col("salesRepEmployeeNumber")).cast("long"))
                     .select(*SCHEMAS["customers"].fieldNames()))
    new_employees = (employees.join(mgrs_gone.withColumn("_gone", F.lit(True)), "reportsTo",
                                    "left")
                     .withColumn("reportsTo", F.when(F.col("_gone"), F.lit(None))
                                 .otherwise(F.col("reportsTo")).cast("long"))
                     .select(*SCHEMAS["employees"].fieldNames()))
    return Change(summary, {
        "customers": new_customers, "employees": new_employees,
        "payments": t.payments.join(cust_gone, "customerNumber", "left_anti"),
        "employee_reports": t.employee_reports.join(emp_ids, "employeeNumber", "left_anti")})


# --------------------------------------------------------------- checkout ---

def _checkout_segments(t: Tables, checkouts: DataFrame) -> DataFrame:
    """Cart events tagged with the checkout that takes them: the customer's
    first checkout posted at or after the event. Events after a customer's
    last checkout are left out.

    Each checkout is copied to the (customer, product) keys the customer
    touched, so the as-of lookup is a running window per (customer, product)
    rather than per customer. It runs from the latest row back, keeping the
    last checkout it met.
    """
    ev = (t.cart_events.filter(F.col("productCode").isNotNull() | (F.col("op") == "clear"))
          .join(checkouts.select("customerNumber").distinct(), "customerNumber", "left_semi"))
    keys = ev.select("customerNumber", "productCode").distinct()
    marks = checkouts.select("customerNumber", F.col("posted_at").alias("event_ts"),
                             F.col("post_id").alias("_chk"))
    marks = marks.join(keys, "customerNumber")
    rows = (ev.withColumn("_chk", F.lit(None).cast("long")).withColumn("_is_mark", F.lit(0))
            .unionByName(marks.withColumn("_is_mark", F.lit(1))
                         .withColumn("event_id", F.lit(None).cast("long"))
                         .withColumn("received_at", F.lit(None).cast("timestamp"))
                         .withColumn("op", F.lit(None).cast("string"))
                         .withColumn("quantity", F.lit(None).cast("string")),
                         allowMissingColumns=True))
    w = (Window.partitionBy("customerNumber", F.coalesce("productCode", F.lit("")))
         .orderBy(F.desc("event_ts"), F.desc("_is_mark"), F.desc("_chk"), F.desc("event_id"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tagged = rows.withColumn("_seg", F.last("_chk", ignorenulls=True).over(w))
    return tagged.filter((F.col("_is_mark") == 0) & F.col("_seg").isNotNull()) \
        .drop("_is_mark", "_chk")


def place_orders(t: Tables) -> Change:
    """Checkout: each cart_checkout post turns the customer's cart as of the
    post (events up to posted_at, minus what earlier checkouts took) into an
    order 'In Process' with lines at cart prices. Empty carts are rejected."""
    req = with_fields(_requests(t, "cart_checkout"), ["comment"])
    events = stored(_checkout_segments(t, req.filter(F.col("customerNumber").isNotNull())))
    # The checkout id stands in for the customer, so each checkout gets its own cart.
    seg_events = events.withColumn("customerNumber", F.col("_seg")).drop("_seg")
    carts = stored(cart_lines(seg_events, t.products)
                   .withColumnRenamed("customerNumber", "post_id"))
    per_cart = carts.groupBy("post_id").agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.sum(F.col("price").cast("decimal(12,2)") * F.col("quantity").cast("decimal(20,0)"))
        .alias("_total"))
    req = req.join(per_cart, "post_id", "left").withColumn("_ok", F.col("line_count").isNotNull())
    orders = allocate(req.filter("_ok"), t.order_headers, "orderNumber", 1, "orderNumber")
    comment = F.when(F.col("f_comment") == "", F.lit("Web Order")).otherwise(F.col("f_comment"))
    heads = orders.select("orderNumber", utc_date("posted_at").alias("orderDate"),
                          F.date_add(utc_date("posted_at"), 7).alias("requiredDate"),
                          F.lit(None).alias("shippedDate"), F.lit("In Process").alias("status"),
                          comment.alias("comments"), "customerNumber")
    numbered = positions(carts.join(orders.select("post_id", "orderNumber"), "post_id"),
                         [F.col("productCode").asc()], group=["orderNumber"],
                         name="orderLineNumber")
    top_line = t.orderdetails.agg(F.coalesce(F.max("orderDetailsNumber"), F.lit(0))
                                  .cast("long").alias("_top"))
    numbered = positions(numbered, [F.col("orderNumber").asc(), F.col("orderLineNumber").asc()],
                         name="_k").crossJoin(F.broadcast(top_line))
    lines = numbered.select((F.col("_top") + F.col("_k")).alias("orderDetailsNumber"),
                            "orderNumber", "productCode",
                            F.least("quantity", F.lit(2**31 - 1)).cast("int").alias("quantityOrdered"),
                            F.col("price").alias("priceEach"), "orderLineNumber")
    out = req.select("post_id", "_ok", "line_count", "_total").join(
        orders.select("post_id", "orderNumber"), "post_id", "left")
    outcomes = _outcome(out, F.col("_ok"), "orderNumber",
                        F.when(F.col("_ok"), F.col("line_count")).alias("line_count"),
                        F.col("_total").cast("double").alias("total"))
    return Change(outcomes, {
        "order_headers": t.order_headers.unionByName(_typed(heads, "order_headers")),
        "orderdetails": t.orderdetails.unionByName(_typed(lines, "orderdetails"))})


def allocate_ids(t: Tables) -> DataFrame:
    """New keys for signup and hire requests: the k-th request of a kind gets
    max(existing key) + k (an empty table starts at 1 for customers and 1001
    for employees)."""
    signups = allocate(_requests(t, "customer_signup"), t.customers, "customerNumber", 1,
                       "new_key")
    hires = allocate(_requests(t, "employee_hire"), t.employees, "employeeNumber", 1001,
                     "new_key")
    return (signups.select("post_id", "form", "new_key")
            .unionByName(hires.select("post_id", "form", "new_key")))

