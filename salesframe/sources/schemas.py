"""Fixed schemas and declared constraints of the back-office tables.

Every table is read under an explicit schema: nothing is inferred. The
constraint metadata (keys, NOT NULL columns, varchar lengths and foreign keys)
mirrors the relational DDL the data came from and drives the quality checks,
the bulk loader and the cascade rules of the change jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType, BinaryType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    ShortType, StringType, StructField, StructType, TimestampType,
)


def _struct(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L = StringType(), LongType()

SCHEMAS: dict[str, StructType] = {
    "offices": _struct(
        ("officeCode", S), ("city", S), ("phone", S), ("addressLine1", S),
        ("addressLine2", S), ("state", S), ("country", S), ("postalCode", S),
        ("territory", S)),
    "productlines": _struct(
        ("productLine", S), ("textDescription", S), ("htmlDescription", S),
        ("image", BinaryType())),
    "employees": _struct(
        ("employeeNumber", L), ("lastName", S), ("firstName", S), ("extension", S),
        ("email", S), ("officeCode", S), ("reportsTo", L), ("jobTitle", S)),
    "locations": _struct(
        ("locationID", L), ("city", S), ("state", S), ("postalCode", S), ("country", S)),
    "customers": _struct(
        ("customerNumber", L), ("customerName", S), ("contactLastName", S),
        ("contactFirstName", S), ("phone", S), ("addressLine1", S), ("addressLine2", S),
        ("locationID", L), ("salesRepEmployeeNumber", L), ("creditLimit", DoubleType())),
    "products": _struct(
        ("productCode", S), ("productName", S), ("productLine", S), ("productScale", S),
        ("productVendor", S), ("productDescription", S), ("quantityInStock", ShortType()),
        ("buyPrice", DoubleType()), ("MSRP", DoubleType())),
    "order_headers": _struct(
        ("orderNumber", L), ("orderDate", DateType()), ("requiredDate", DateType()),
        ("shippedDate", DateType()), ("status", S), ("comments", S), ("customerNumber", L)),
    "orderdetails": _struct(
        ("orderDetailsNumber", L), ("orderNumber", L), ("productCode", S),
        ("quantityOrdered", IntegerType()), ("priceEach", DoubleType()),
        ("orderLineNumber", ShortType())),
    "payments": _struct(
        ("customerNumber", L), ("checkNumber", S), ("paymentDate", DateType()),
        ("amount", DecimalType(10, 2))),
    "employee_reports": _struct(
        ("reportId", L), ("employeeNumber", L), ("reportContent", S),
        ("reportDate", TimestampType())),
    "cart_events": _struct(
        ("event_id", L), ("event_ts", TimestampType()), ("received_at", TimestampType()),
        ("customerNumber", L), ("productCode", S), ("op", S), ("quantity", S)),
    "form_posts": _struct(
        ("post_id", L), ("posted_at", TimestampType()), ("form", S),
        ("customerNumber", L), ("employeeNumber", L), ("target", S),
        ("fields", ArrayType(_struct(("name", S), ("value", S))))),
}

# One week of posts, shaped like the others.
SCHEMAS["desk_posts"] = SCHEMAS["form_posts"]

# Parents before children: the order in which a full reload writes tables.
LOAD_ORDER = [
    "offices", "productlines", "employees", "locations", "customers", "products",
    "order_headers", "orderdetails", "payments", "employee_reports",
]

# The ten relational tables plus the two event tables.
ALL_TABLES = LOAD_ORDER + ["cart_events", "form_posts"]

PRIMARY_KEYS: dict[str, str] = {
    "offices": "officeCode", "productlines": "productLine", "employees": "employeeNumber",
    "locations": "locationID", "customers": "customerNumber", "products": "productCode",
    "order_headers": "orderNumber", "orderdetails": "orderDetailsNumber",
    "payments": "checkNumber", "employee_reports": "reportId",
}

UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "orderdetails": [["orderNumber", "productCode"]],
    "locations": [["city", "state", "postalCode", "country"]],
}

# Columns declared NOT NULL in the source DDL.
NOT_NULL: dict[str, list[str]] = {
    "offices": ["officeCode", "city", "phone", "addressLine1", "country", "postalCode",
                "territory"],
    "productlines": ["productLine"],
    "employees": ["employeeNumber", "lastName", "firstName", "extension", "email",
                  "officeCode", "jobTitle"],
    "locations": ["locationID", "city", "country"],
    "customers": ["customerNumber", "customerName", "contactLastName", "contactFirstName",
                  "phone", "addressLine1"],
    "products": ["productCode", "productName", "productLine", "productScale",
                 "productVendor", "productDescription", "quantityInStock", "buyPrice", "MSRP"],
    "order_headers": ["orderNumber", "orderDate", "requiredDate", "status", "customerNumber"],
    "orderdetails": ["orderDetailsNumber", "orderNumber", "quantityOrdered", "priceEach",
                     "orderLineNumber"],
    "payments": ["customerNumber", "checkNumber", "paymentDate", "amount"],
    "employee_reports": ["reportId", "employeeNumber", "reportContent"],
}

# Declared varchar lengths, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "offices": {"officeCode": 10, "city": 50, "phone": 50, "addressLine1": 50,
                "addressLine2": 50, "state": 50, "country": 50, "postalCode": 15,
                "territory": 10},
    "productlines": {"productLine": 50, "textDescription": 4000},
    "employees": {"lastName": 50, "firstName": 50, "extension": 10, "email": 100,
                  "officeCode": 10, "jobTitle": 50},
    "locations": {"city": 50, "state": 50, "postalCode": 15, "country": 50},
    "customers": {"customerName": 50, "contactLastName": 50, "contactFirstName": 50,
                  "phone": 50, "addressLine1": 50, "addressLine2": 50},
    "products": {"productCode": 15, "productName": 70, "productLine": 50,
                 "productScale": 10, "productVendor": 50},
    "order_headers": {"status": 15},
    "orderdetails": {"productCode": 15},
    "payments": {"checkNumber": 50},
    "employee_reports": {},
}


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str
    on_delete: str  # "cascade", "set_null" or "restrict"


FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("employees", "officeCode", "offices", "officeCode", "cascade"),
    ForeignKey("employees", "reportsTo", "employees", "employeeNumber", "set_null"),
    ForeignKey("customers", "salesRepEmployeeNumber", "employees", "employeeNumber", "set_null"),
    ForeignKey("customers", "locationID", "locations", "locationID", "restrict"),
    ForeignKey("products", "productLine", "productlines", "productLine", "restrict"),
    ForeignKey("order_headers", "customerNumber", "customers", "customerNumber", "restrict"),
    ForeignKey("orderdetails", "orderNumber", "order_headers", "orderNumber", "cascade"),
    ForeignKey("orderdetails", "productCode", "products", "productCode", "cascade"),
    ForeignKey("payments", "customerNumber", "customers", "customerNumber", "cascade"),
    ForeignKey("employee_reports", "employeeNumber", "employees", "employeeNumber", "cascade"),
]

# Tables whose size is fixed by the business (a few dozen rows whatever the
# data volume), so broadcasting them is always safe.
FIXED_SIZE_TABLES = frozenset({"offices", "productlines"})
