"""Data quality: form-request validation and declared-constraint checks.

Validators take raw form posts and add ``errors``, an array of stable codes
in rule order (all failed rules, not just the first). Constraint checks count,
or flag per row, the stored rows that break a primary key, unique key,
NOT NULL, varchar length or foreign key of the relational schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.exprs import ascii_decimal, fold_key, is_natural, is_positive
from salesframe.functions.forms import WHITESPACE_CLASS, error_array, posts_of, with_fields
from salesframe.sources.schemas import (
    FOREIGN_KEYS, LOAD_ORDER, MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS, UNIQUE_KEYS,
)
from salesframe.sources.tables import Tables

# ----------------------------------------------------------- form checks ---

PRODUCT_FIELDS = ["productCode", "productName", "productLine", "productScale", "productVendor",
                  "productDescription", "quantityInStock", "buyPrice", "MSRP"]
PRODUCT_MAX = {"productCode": 15, "productName": 70, "productLine": 50, "productScale": 10,
               "productVendor": 50}
CUSTOMER_FIELDS = ["customerName", "contactFirstName", "contactLastName", "phone",
                   "addressLine1", "city", "country"]
CONTACT_FIELDS = ["contactFirstName", "contactLastName"]
OFFICE_ADD_FIELDS = ["officeCode", "city", "phone", "addressLine1", "country", "postalCode",
                     "territory"]
OFFICE_EDIT_FIELDS = ["phone", "addressLine1", "postalCode", "territory"]
STAFF_FORM_FIELDS = {
    "employee_hire": ["firstName", "lastName", "extension", "email", "officeCode"],
    "report_note": ["reportContent"],
    "employee_email": ["email"],
}
PHONE_PATTERN = r"^[0-9+\-" + WHITESPACE_CLASS[1:-1] + r"]{6,20}$"


def _f(name: str) -> Column:
    return F.col("f_" + name)


def _filled(name: str) -> Column:
    return _f(name) != F.lit("")


def _result(df: DataFrame, rules: Sequence[tuple[Column, str]], *extra: str) -> DataFrame:
    errors = error_array(rules)
    return df.select("post_id", "form", (F.size(errors) == 0).alias("valid"),
                     errors.alias("errors"), *extra)


def product_rules(mode_edit: Column) -> list[tuple[Column, str]]:
    """Catalog rules over the ``f_*`` columns plus the ``_line_known`` and
    ``_code_taken`` lookups; edit mode skips the product-code rules."""
    code_rule = ~mode_edit
    rules: list[tuple[Column, str]] = []
    for name in PRODUCT_FIELDS:
        need = ~_filled(name)
        rules.append((code_rule & need if name == "productCode" else need, f"required:{name}"))
    for name, limit in PRODUCT_MAX.items():
        too_long = _filled(name) & (F.length(_f(name)) > limit)
        rules.append((code_rule & too_long if name == "productCode" else too_long,
                      f"too_long:{name}"))
    buy, msrp = ascii_decimal(_f("buyPrice")), ascii_decimal(_f("MSRP"))
    rules += [
        (_filled("quantityInStock") & ~is_natural(_f("quantityInStock")), "bad_stock"),
        (_filled("buyPrice") & ~is_positive(_f("buyPrice")), "bad_buy_price"),
        (_filled("MSRP") & ~is_positive(_f("MSRP")), "bad_msrp"),
        (buy.isNotNull() & msrp.isNotNull() & (msrp < buy), "msrp_below_buy"),
        (_filled("productLine") & ~F.col("_line_known"), "unknown_line"),
        (code_rule & _filled("productCode") & F.col("_code_taken"), "code_taken"),
    ]
    return rules


def product_requests(t: Tables, forms: Sequence[str] = ("product_create", "product_edit"),
                     posts: DataFrame | None = None, known_codes: DataFrame | None = None
                     ) -> DataFrame:
    """Product posts with stripped ``f_*`` fields and the line/code lookups."""
    posts = posts_of(posts if posts is not None else t.form_posts, forms)
    df = with_fields(posts, PRODUCT_FIELDS)
    lines = F.broadcast(t.productlines.select(fold_key("productLine").alias("_lk"))
                        .distinct().withColumn("_line_known", F.lit(True)))
    codes = (known_codes if known_codes is not None else t.products.select("productCode")) \
        .select(fold_key("productCode").alias("_ck")).distinct() \
        .withColumn("_code_taken", F.lit(True))
    df = (df.join(lines, fold_key(_f("productLine")) == F.col("_lk"), "left")
          .join(codes, fold_key(_f("productCode")) == F.col("_ck"), "left"))
    return df.withColumn("_line_known", F.coalesce("_line_known", F.lit(False))) \
        .withColumn("_code_taken", F.coalesce("_code_taken", F.lit(False)))


def validate_products(t: Tables) -> DataFrame:
    """Check product create and edit requests against the catalog rules."""
    df = product_requests(t)
    return _result(df, product_rules(F.col("form") == F.lit("product_edit")))


def customer_rules(profile: Column) -> list[tuple[Column, str]]:
    rules: list[tuple[Column, str]] = []
    for name in CUSTOMER_FIELDS:
        need = ~_filled(name)
        rules.append((~profile & need if name == "customerName" else need, f"required:{name}"))
    for name in CONTACT_FIELDS:
        rules.append((_filled(name) & (F.length(_f(name)) < 2), f"short_name:{name}"))
    rules.append((_filled("phone") & ~_f("phone").rlike(PHONE_PATTERN), "bad_phone"))
    rules.append((_filled("phone") & F.col("_phone_taken"), "phone_taken"))
    for name in CUSTOMER_FIELDS:
        if name == "phone":
            continue
        long_ = _filled(name) & (F.length(_f(name)) > 50)
        rules.append((~profile & long_ if name == "customerName" else long_,
                      f"too_long:{name}"))
    return rules


def customer_requests(t: Tables, forms: Sequence[str] = ("customer_signup", "customer_profile"),
                      posts: DataFrame | None = None) -> DataFrame:
    """Customer posts with stripped fields and ``_phone_taken`` (by another customer)."""
    posts = posts_of(posts if posts is not None else t.form_posts, forms)
    df = with_fields(posts, CUSTOMER_FIELDS)
    phones = (t.customers.select(F.col("phone").alias("_ph"),
                                 F.col("customerNumber").alias("_owner")))
    # Per phone: how many customers hold it and the lowest holder; a profile
    # post only conflicts with a holder other than the poster.
    holders = phones.groupBy("_ph").agg(F.count(F.lit(1)).alias("_holders"),
                                        F.min("_owner").alias("_holder"))
    df = df.join(holders, _f("phone") == F.col("_ph"), "left")
    taken = (F.coalesce(F.col("_holders"), F.lit(0)) > 0) & ~(
        (F.col("form") == F.lit("customer_profile")) & (F.col("_holders") == 1)
        & (F.col("_holder") == F.col("customerNumber")))
    return df.withColumn("_phone_taken", taken)


def validate_customers(t: Tables) -> DataFrame:
    """Check signup and profile requests against the customer rules."""
    df = customer_requests(t)
    return _result(df, customer_rules(F.col("form") == F.lit("customer_profile")))


def payment_rules() -> list[tuple[Column, str]]:
    return [
        (~_filled("checkNumber"), "required:checkNumber"),
        (~_filled("amount"), "required:amount"),
        (_filled("amount") & ~is_positive(_f("amount")), "bad_amount"),
        (_filled("checkNumber") & (F.length(_f("checkNumber")) < 5), "short_check"),
    ]


def validate_payments(t: Tables) -> DataFrame:
    """Check payment requests: amount positive, check number long enough."""
    df = with_fields(posts_of(t.form_posts, ["payment_create"]), ["checkNumber", "amount"])
    return _result(df, payment_rules())


def office_rules() -> list[tuple[Column, str]]:
    add = F.col("form") == F.lit("office_add")
    rules = []
    for name in OFFICE_ADD_FIELDS:
        need = ~_filled(name)
        rules.append((need if name in OFFICE_EDIT_FIELDS else add & need, f"required:{name}"))
    rules.append((add & _filled("officeCode") & F.col("_code_taken"), "code_taken"))
    return rules


def office_requests(t: Tables, posts: DataFrame | None = None,
                    known_codes: DataFrame | None = None) -> DataFrame:
    posts = posts_of(posts if posts is not None else t.form_posts, ["office_add", "office_edit"])
    df = with_fields(posts, OFFICE_ADD_FIELDS + ["addressLine2", "state"])
    codes = F.broadcast((known_codes if known_codes is not None else t.offices)
                        .select(F.col("officeCode").alias("_oc")).distinct()
                        .withColumn("_code_taken", F.lit(True)))
    return (df.join(codes, _f("officeCode") == F.col("_oc"), "left")
            .withColumn("_code_taken", F.coalesce("_code_taken", F.lit(False))))


def validate_offices(t: Tables) -> DataFrame:
    """Check office add and edit requests for required fields and an unused code."""
    return _result(office_requests(t), office_rules())


def staff_rules() -> list[tuple[Column, str]]:
    rules = []
    seen = []
    for form, names in STAFF_FORM_FIELDS.items():
        for name in names:
            key = (form, name)
            if key in seen:
                continue
            seen.append(key)
            rules.append(((F.col("form") == F.lit(form)) & ~_filled(name), f"required:{name}"))
    return rules


def validate_staff_records(t: Tables) -> DataFrame:
    """Check hire, note and email-change requests for non-empty fields (nothing
    is stripped: a value of spaces counts as content)."""
    names = sorted({n for ns in STAFF_FORM_FIELDS.values() for n in ns})
    df = with_fields(posts_of(t.form_posts, list(STAFF_FORM_FIELDS)), names, strip=False)
    return _result(df, staff_rules())


# -------------------------------------------------- declared constraints ---

def _duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key (all parts non-null) is shared by more than one row, with
    the number of holders: a partial aggregation, safe for hot keys."""
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    return present.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)


def _rule_counts(t: Tables, table: str) -> list[DataFrame]:
    df = t[table]
    parts = []
    pk = PRIMARY_KEYS[table]
    parts.append(_duplicate_rows(df, [pk]).agg(
        F.lit(table).alias("table_name"), F.lit("pk").alias("rule"),
        F.sum("_n").alias("violating_rows")))
    for keys in UNIQUE_KEYS.get(table, []):
        parts.append(_duplicate_rows(df, keys).agg(
            F.lit(table).alias("table_name"), F.lit("unique:" + ",".join(keys)).alias("rule"),
            F.sum("_n").alias("violating_rows")))
    row_rules = [(F.col(c).isNull(), f"not_null:{c}") for c in NOT_NULL[table]]
    row_rules += [(F.length(F.col(c)) > n, f"length:{c}") for c, n in MAX_LENGTHS[table].items()]
    if row_rules:
        counts = df.agg(*[F.sum(F.when(cond, 1).otherwise(0)).alias(f"r{i}")
                          for i, (cond, _) in enumerate(row_rules)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("violating_rows"))
            for i, (_, name) in enumerate(row_rules)]))
        parts.append(counts.select(stacked.alias("s")).select(
            F.lit(table).alias("table_name"), "s.rule", "s.violating_rows"))
    return parts


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(t: Tables, tables: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Rows breaking primary keys, unique keys, NOT NULL and declared lengths,
    one row per (table, rule) with at least one violation. One job: each
    table is scanned once for all its row rules."""
    out = _union([p for table in tables for p in _rule_counts(t, table)])
    return out.filter(F.col("violating_rows") > 0) \
        .withColumn("violating_rows", F.col("violating_rows").cast("long"))


def _orphans(t: Tables, fk) -> DataFrame:
    child = t[fk.child_table].select(F.col(fk.child_column).alias("_k")).filter(
        F.col("_k").isNotNull())
    parent = t[fk.parent_table].select(F.col(fk.parent_column).alias("_k")).distinct()
    return child.join(parent, "_k", "left_anti")


def check_foreign_keys(t: Tables) -> DataFrame:
    """Dangling references per declared foreign key (null references are valid)."""
    parts = [_orphans(t, fk).agg(
        F.lit(fk.child_table).alias("child_table"), F.lit(fk.child_column).alias("child_column"),
        F.lit(fk.parent_table).alias("parent_table"),
        F.count(F.lit(1)).cast("long").alias("orphan_rows")) for fk in FOREIGN_KEYS]
    return _union(parts)


def flag_rows(t: Tables, table: str) -> DataFrame:
    """The table's rows with ``violations``: every pk, not-null, length and
    foreign-key rule the row breaks ('pk', 'not_null:c', 'length:c', 'fk:c')."""
    df = t[table]
    pk = PRIMARY_KEYS[table]
    dup = _duplicate_rows(df, [pk]).select(F.col(pk).alias("_dup_key"),
                                           F.lit(True).alias("_dup"))
    out = df.join(dup, df[pk] == dup["_dup_key"], "left").drop("_dup_key")
    rules: list[tuple[Column, str]] = [(F.coalesce(F.col("_dup"), F.lit(False)), "pk")]
    rules += [(F.col(c).isNull(), f"not_null:{c}") for c in NOT_NULL[table]]
    rules += [(F.length(F.col(c)) > n, f"length:{c}") for c, n in MAX_LENGTHS[table].items()]
    drop = ["_dup"]
    for i, fk in enumerate(x for x in FOREIGN_KEYS if x.child_table == table):
        parent = (t[fk.parent_table].select(F.col(fk.parent_column).alias(f"_p{i}")).distinct()
                  .withColumn(f"_ok{i}", F.lit(True)))
        out = out.join(parent, out[fk.child_column] == parent[f"_p{i}"], "left")
        rules.append((F.col(fk.child_column).isNotNull() & F.col(f"_ok{i}").isNull(),
                      f"fk:{fk.child_column}"))
        drop += [f"_p{i}", f"_ok{i}"]
    return out.withColumn("violations", error_array(rules)).drop(*drop)
