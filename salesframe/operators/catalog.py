"""Catalog listings, facets, popularity, availability, role scoping and the
random 'lucky pick'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.exprs import fold_key
from salesframe.functions.ranking import positions
from salesframe.operators.sales import revenue_lines
from salesframe.sources.tables import Tables

# Page sizes the catalog accepts; anything else falls back to the default.
CATALOG_PAGE_SIZES = (5, 10, 20, 50)
DEFAULT_PAGE_SIZE = 10

TEASER_LENGTH = 100


def product_lines(t: Tables) -> DataFrame:
    """Product lines with description and a teaser: the first 100 characters
    plus '...' (always appended; a null description gives a null teaser)."""
    d = F.col("textDescription")
    return t.productlines.select(
        "productLine", "textDescription",
        F.concat(F.substring(d, 1, TEASER_LENGTH), F.lit("...")).alias("teaser"))


def _blank(value: str | None) -> bool:
    return value is None or not value.strip()


def filter_catalog(t: Tables, vendor: str | None = None, line: str | None = None) -> DataFrame:
    """Products of a vendor and a line, each optional; matching ignores case and
    trailing spaces, and a blank value means no filter."""
    out = t.products
    if not _blank(vendor):
        out = out.filter(fold_key("productVendor") == F.lit(vendor.rstrip(" ").lower()))
    if not _blank(line):
        out = out.filter(fold_key("productLine") == F.lit(line.rstrip(" ").lower()))
    return out.select("productCode", "productName", "productLine", "productVendor", "MSRP")


def catalog_for_role(t: Tables, role: str = "customer") -> DataFrame:
    """Only employees see buy price and stock; other roles get nulls."""
    staff = role == "employee"
    buy = F.col("buyPrice") if staff else F.lit(None).cast("double")
    stock = F.col("quantityInStock") if staff else F.lit(None).cast("smallint")
    return t.products.select("productCode", "productName", "productLine", "MSRP",
                             buy.alias("buyPrice"), stock.alias("quantityInStock"))


def product_availability(t: Tables) -> DataFrame:
    """Stock flags and the selling price (MSRP, else buy price, else 0, where 0
    counts as missing)."""
    return t.products.select(
        "productCode",
        (F.col("quantityInStock") < 100).alias("low_stock"),
        (F.col("quantityInStock") > 0).alias("in_stock"),
        selling_price().alias("selling_price"))


def selling_price(msrp: str = "MSRP", buy: str = "buyPrice") -> F.Column:
    return F.coalesce(F.nullif(F.col(msrp), F.lit(0.0)), F.nullif(F.col(buy), F.lit(0.0)),
                      F.lit(0.0))


def product_popularity(t: Tables, product_line: str) -> DataFrame:
    """Products of one line ranked by units ever ordered; unsold ones at 0."""
    products = t.products.filter(F.col("productLine") == F.lit(product_line)) \
        .select("productCode", "productName")
    units = (revenue_lines(t).join(products.select("productCode"), "productCode", "left_semi")
             .groupBy("productCode").agg(F.sum("quantityOrdered").alias("units")))
    out = (products.join(units, "productCode", "left")
           .withColumn("units", F.coalesce("units", F.lit(0)).cast("long")))
    return positions(out, [F.col("units").desc(), F.col("productCode")])


def catalog_facets(t: Tables) -> DataFrame:
    """Facet values: distinct vendors and lines of products, and every office city."""
    vendors = t.products.select(F.lit("vendor").alias("facet"),
                                F.col("productVendor").alias("value")).distinct()
    lines = t.products.select(F.lit("line").alias("facet"),
                              F.col("productLine").alias("value")).distinct()
    values = vendors.unionByName(lines).withColumn("_tie", F.lit(None).cast("string"))
    cities = t.offices.select(F.lit("office_city").alias("facet"),
                              F.col("city").alias("value"), F.col("officeCode").alias("_tie"))
    out = values.unionByName(cities)
    ranked = positions(out, [F.lower("value"), F.col("value"), F.col("_tie")], group=["facet"])
    return ranked.select("facet", "value", "position")


def _catalog_sort(sort: str | None) -> list[F.Column]:
    if sort in ("price_asc", "price_desc"):
        c = F.col("buyPrice")
        keys = [c.asc() if sort.endswith("asc") else c.desc()]
    elif sort in ("stock_asc", "stock_desc"):
        c = F.col("quantityInStock")
        keys = [c.asc() if sort.endswith("asc") else c.desc()]
    elif sort in ("name_asc", "name_desc"):
        lo, raw = F.lower("productName"), F.col("productName")
        keys = [lo.asc(), raw.asc()] if sort.endswith("asc") else [lo.desc(), raw.desc()]
    else:
        keys = [F.col("productLine").asc(), F.col("productName").asc()]
    return keys + [F.col("productCode").asc()]


def sort_catalog(t: Tables, sort: str | None = None) -> DataFrame:
    """The catalog numbered in a named sort; every sort ends in productCode."""
    out = t.products.select("productCode", "productName", "productLine", "buyPrice",
                            "quantityInStock")
    return positions(out, _catalog_sort(sort))


def page_size(per_page: int | None) -> int:
    return per_page if per_page in CATALOG_PAGE_SIZES else DEFAULT_PAGE_SIZE


def paginate(t: Tables, page: int = 1, per_page: int | None = None,
             sort: str | None = None) -> DataFrame:
    """One 1-based page of the sorted catalog; a page past the end is empty."""
    size = page_size(per_page)
    page = max(1, int(page))
    ranked = sort_catalog(t, sort)
    lo, hi = (page - 1) * size + 1, page * size
    return ranked.filter(F.col("position").between(lo, hi)).select("productCode", "position")


def products_by_price(t: Tables, product_line: str, direction: str = "asc") -> DataFrame:
    """Products of one line numbered by MSRP in either direction."""
    out = (t.products.filter(F.col("productLine") == F.lit(product_line))
           .select("productCode", "productName", "MSRP"))
    msrp = F.col("MSRP").desc() if direction == "desc" else F.col("MSRP").asc()
    return positions(out, [msrp, F.col("productCode").asc()])


def lookup_by_key(t: Tables, table: str, keys: DataFrame) -> DataFrame:
    """Rows of a table whose key equals one of ``keys`` exactly (a semi-join,
    so a key asked for twice still gives one row)."""
    key_cols = {"products": ["productCode"], "order_headers": ["orderNumber"],
                "payments": ["customerNumber", "checkNumber"]}[table]
    return t[table].join(keys.select(*key_cols).distinct(), key_cols, "left_semi")


def edited_product_keys(t: Tables) -> DataFrame:
    """Product codes targeted by product edit or delete posts."""
    return (t.form_posts.filter(F.col("form").isin("product_edit", "product_delete"))
            .select(F.col("target").alias("productCode")))


def _draw(seed: int, stage: str, key: F.Column) -> F.Column:
    """Deterministic uniform draw: the md5 of (seed, stage, key)."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(stage), key.cast("string")))


def lucky_pick(t: Tables, seed: int = 42) -> DataFrame:
    """A random order, a random product of its lines, a city to visit and a
    lucky number from 1 to 100; the same seed gives the same row.

    Each draw is a ``min_by`` over a seeded hash: one distributed aggregate,
    no sort of the whole table.
    """
    order = t.order_headers.agg(
        F.min_by(F.struct("orderNumber", "customerNumber"),
                 _draw(seed, "order", F.col("orderNumber"))).alias("o")) \
        .select("o.orderNumber", "o.customerNumber")
    lines = (revenue_lines(t).select("orderNumber", "orderDetailsNumber", "productCode")
             .join(F.broadcast(order.select("orderNumber")), "orderNumber")
             .join(t.products.select("productCode", "productName"), "productCode"))
    line = lines.agg(F.min_by(F.struct("orderNumber", "productCode", "productName"),
                              _draw(seed, "line", F.col("orderDetailsNumber"))).alias("l")) \
        .select("l.orderNumber", "l.productCode", "l.productName") \
        .filter(F.col("orderNumber").isNotNull())
    rep_city = (order.join(t.customers.select("customerNumber", "salesRepEmployeeNumber"),
                           "customerNumber", "left")
                .join(t.employees.select(F.col("employeeNumber").alias("salesRepEmployeeNumber"),
                                         "officeCode"), "salesRepEmployeeNumber", "left")
                .join(F.broadcast(t.offices.select("officeCode", F.col("city").alias("_rep_city"))),
                      "officeCode", "left")
                .select("orderNumber", "_rep_city"))
    any_city = t.offices.agg(F.min_by("city", _draw(seed, "office", F.col("officeCode")))
                             .alias("_any_city"))
    lucky = F.lit(1) + F.pmod(F.conv(F.substring(_draw(seed, "number", F.lit(0)), 1, 8),
                                     16, 10).cast("long"), F.lit(100))
    return (F.broadcast(line).join(F.broadcast(rep_city), "orderNumber")
            .crossJoin(F.broadcast(any_city))
            .select("orderNumber",
                    F.coalesce("_rep_city", "_any_city").alias("city_to_visit"),
                    F.col("productName").alias("product_to_buy"), "productCode",
                    lucky.cast("int").alias("lucky_number")))

