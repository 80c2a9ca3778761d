"""Runnable report and listing jobs: each takes a session and the folder that
holds the Parquet tables, and returns the result DataFrame (lazy).

Parameters default to the values a nightly run of the back office uses; pass
others as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesframe.operators import catalog, customers, orders, reports, sales, staff, trends
from salesframe.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# reports
def office_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.office_manager(_t(spark, data_dir))


def office_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.office_headcount(_t(spark, data_dir))


def office_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.office_scorecard(_t(spark, data_dir))


def office_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.office_revenue_share(_t(spark, data_dir))


def rep_vs_office_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rep_vs_office_average(_t(spark, data_dir))


def search_rep_comparison(spark: SparkSession, data_dir: str, city: str | None = None,
                          term: str | None = "ka") -> DataFrame:
    return reports.search_rep_comparison(_t(spark, data_dir), city=city, term=term)


def rep_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rep_line_revenue(_t(spark, data_dir))


def unproductive_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unproductive_reps(_t(spark, data_dir))


def category_order_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_order_average(_t(spark, data_dir))


def office_category_analysis(spark: SparkSession, data_dir: str, office: str | None = None,
                             category: str | None = None) -> DataFrame:
    return reports.office_category_analysis(_t(spark, data_dir), office, category)


def office_category_count(spark: SparkSession, data_dir: str, office: str | None = None,
                          category: str | None = None) -> DataFrame:
    return reports.office_category_count(_t(spark, data_dir), office, category)


def category_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_verdict(_t(spark, data_dir))


def office_product_revenue(spark: SparkSession, data_dir: str, city: str | None = None,
                           year: str | None = None,
                           product_line: str | None = None) -> DataFrame:
    return reports.office_product_revenue(_t(spark, data_dir), city, year, product_line)


def product_line_profitability(spark: SparkSession, data_dir: str, status: str = "Shipped",
                               start: str = "2004-01-01",
                               end: str = "2005-01-01") -> DataFrame:
    return reports.product_line_profitability(_t(spark, data_dir), status, start, end)


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_fact(_t(spark, data_dir))


# customers
def customer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_balance(_t(spark, data_dir))


def debt_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.debt_status(_t(spark, data_dir))


def search_customers(spark: SparkSession, data_dir: str, term: str = "ka") -> DataFrame:
    return customers.search_customers(_t(spark, data_dir), term)


def customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_details(_t(spark, data_dir))


def rep_customer_spend(spark: SparkSession, data_dir: str, employee_number: int | None = None,
                       search: str | None = None, sort: str | None = None) -> DataFrame:
    return customers.rep_customer_spend(_t(spark, data_dir), employee_number, search, sort)


def all_customer_spend(spark: SparkSession, data_dir: str, search: str | None = None,
                       sort: str | None = None) -> DataFrame:
    return customers.all_customer_spend(_t(spark, data_dir), search, sort)


def customer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_statement(_t(spark, data_dir))


def payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.payment_history(_t(spark, data_dir))


# orders
def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_totals(_t(spark, data_dir))


def order_items_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_items_summary(_t(spark, data_dir))


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_lines(_t(spark, data_dir))


def orders_by_category(spark: SparkSession, data_dir: str,
                       categories: tuple[str, ...] = ("Kits", "Tractors")) -> DataFrame:
    return orders.orders_by_category(_t(spark, data_dir), list(categories))


def orders_by_status(spark: SparkSession, data_dir: str,
                     statuses: tuple[str, ...] = ("On Hold", "Disputed")) -> DataFrame:
    return orders.orders_by_status(_t(spark, data_dir), list(statuses))


def orders_by_price_band(spark: SparkSession, data_dir: str,
                         bands: tuple[str, ...] = ("0-1000", "100000+")) -> DataFrame:
    return orders.orders_by_price_band(_t(spark, data_dir), list(bands))


def order_search_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_search_text(_t(spark, data_dir))


def orders_by_text(spark: SparkSession, data_dir: str,
                   pattern: str = "kit|Disputed|March") -> DataFrame:
    return orders.orders_by_text(_t(spark, data_dir), pattern)


def search_orders(spark: SparkSession, data_dir: str,
                  statuses: tuple[str, ...] = ("Shipped", "Disputed"),
                  categories: tuple[str, ...] = ("Kits",),
                  bands: tuple[str, ...] = ("1000-10000", "10000-50000"),
                  pattern: str | None = "a", sort: str | None = "price_desc",
                  customer_number: int | None = None) -> DataFrame:
    return orders.search_orders(_t(spark, data_dir), list(statuses), list(categories),
                                list(bands), pattern, sort, customer_number)


def sort_orders(spark: SparkSession, data_dir: str, option: str = "date_desc") -> DataFrame:
    return orders.sort_orders(_t(spark, data_dir), option)


def order_history(spark: SparkSession, data_dir: str, sort: str = "newest") -> DataFrame:
    return orders.order_history(_t(spark, data_dir), sort)


def visible_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.visible_orders(_t(spark, data_dir))


# catalog
def product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.product_lines(_t(spark, data_dir))


def filter_catalog(spark: SparkSession, data_dir: str, vendor: str | None = None,
                   line: str | None = "kits") -> DataFrame:
    return catalog.filter_catalog(_t(spark, data_dir), vendor, line)


def catalog_for_role(spark: SparkSession, data_dir: str, role: str = "customer") -> DataFrame:
    return catalog.catalog_for_role(_t(spark, data_dir), role)


def product_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.product_availability(_t(spark, data_dir))


def product_popularity(spark: SparkSession, data_dir: str,
                       product_line: str = "Locomotives") -> DataFrame:
    return catalog.product_popularity(_t(spark, data_dir), product_line)


def catalog_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_facets(_t(spark, data_dir))


def sort_catalog(spark: SparkSession, data_dir: str, sort: str = "stock_desc") -> DataFrame:
    return catalog.sort_catalog(_t(spark, data_dir), sort)


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.page_counts(_t(spark, data_dir))


def paginate(spark: SparkSession, data_dir: str, page: int = 3, per_page: int = 7) -> DataFrame:
    return catalog.paginate(_t(spark, data_dir), page, per_page)


def products_by_price(spark: SparkSession, data_dir: str, product_line: str = "Biplanes",
                      direction: str = "desc") -> DataFrame:
    return catalog.products_by_price(_t(spark, data_dir), product_line, direction)


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return catalog.lookup_by_key(t, "products", catalog.edited_product_keys(t))


def lucky_pick(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    return catalog.lucky_pick(_t(spark, data_dir), seed)


# staff
def employee_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.employee_roles(_t(spark, data_dir))


def direct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.direct_reports(_t(spark, data_dir))


def team_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.team_reports(_t(spark, data_dir))


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.report_history(_t(spark, data_dir))


# over time and over baskets
def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_sales_report(_t(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str, as_of: str = "2005-06-30") -> DataFrame:
    return trends.receivables_aging(_t(spark, data_dir), as_of)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.products_bought_together(_t(spark, data_dir))
