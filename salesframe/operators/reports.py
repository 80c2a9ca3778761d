"""Management reports over offices, reps, customers, orders and product lines.

Every report aggregates bottom-up: order lines are summed per order (inside the
orderNumber partitioning of the deduplicated lines), orders per customer,
customers per rep and reps per office. Each join therefore meets an already
aggregated side, never the raw fact fanned out by a dimension, and partial
(map-side) aggregation absorbs hot customers and hot products before any
shuffle. Only the fixed-size tables (offices, product lines) are broadcast by
hint; everything else is left to Catalyst's size estimates and AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.exprs import (
    full_name, is_leader_ci, is_rep, safe_ratio, to_double,
)
from salesframe.functions.ranking import small_positions
from salesframe.operators.sales import credited_customers, order_revenue, revenue_lines
from salesframe.sources.tables import Tables

REGIONAL_LEAD = "Regional Lead"


def _offices(t: Tables, *cols: str) -> DataFrame:
    return F.broadcast(t.offices.select("officeCode", *cols))


# ---------------------------------------------------------------- offices ---

def office_manager(t: Tables) -> DataFrame:
    """One leader name per office (lowest employeeNumber among titles holding
    manager, president or vp in any case), else 'Regional Lead'."""
    leaders = (t.employees.filter(is_leader_ci())
               .groupBy("officeCode")
               .agg(F.min_by(full_name(), F.col("employeeNumber")).alias("leader")))
    return (t.offices.select("officeCode").join(leaders, "officeCode", "left")
            .select("officeCode",
                    F.coalesce("leader", F.lit(REGIONAL_LEAD)).alias("manager_name")))


def office_headcount(t: Tables) -> DataFrame:
    """Offices with their employee count, by country then city."""
    staff = t.employees.groupBy("officeCode").agg(F.count(F.lit(1)).alias("employee_count"))
    out = (t.offices.select("officeCode", "city", "country", "territory")
           .join(staff, "officeCode", "left")
           .withColumn("employee_count", F.coalesce("employee_count", F.lit(0)).cast("long")))
    return small_positions(out, ["country", "city", "officeCode"])


def _office_sales(t: Tables) -> DataFrame:
    """Per office code with credited customers: customers, orders (empty ones
    included) and exact revenue."""
    per_order = order_revenue(t)
    per_customer = (t.order_headers.select("orderNumber", "customerNumber")
                    .join(per_order, "orderNumber", "left")
                    .groupBy("customerNumber")
                    .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("rev").alias("rev")))
    return (credited_customers(t).join(per_customer, "customerNumber", "left")
            .groupBy("officeCode")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.coalesce(F.sum("n_orders"), F.lit(0)).alias("total_orders"),
                 F.sum("rev").alias("rev")))


def office_scorecard(t: Tables) -> DataFrame:
    """Per office: staff, customers, orders, revenue, leader and mean ticket.

    Empty offices stay, with zeros. Ordered by revenue descending, then code.
    """
    staff = t.employees.groupBy("officeCode").agg(F.count(F.lit(1)).alias("active_employees"))
    sales = _office_sales(t)
    out = (t.offices.select("officeCode", "city", "country", "territory")
           .join(staff, "officeCode", "left")
           .join(sales, "officeCode", "left")
           .join(office_manager(t), "officeCode", "left"))
    rev = F.coalesce(F.col("rev"), F.lit(0).cast("decimal(38,2)"))
    orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("long")
    out = out.select(
        "officeCode", "city", "country", "territory",
        F.coalesce("active_employees", F.lit(0)).cast("long").alias("active_employees"),
        F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count"),
        orders.alias("total_orders"),
        to_double(rev).alias("total_revenue"),
        "manager_name",
        safe_ratio(rev, orders).alias("avg_ticket_size"),
        rev.alias("_rev"))
    return small_positions(out, [F.col("_rev").desc(), "officeCode"]).drop("_rev")


def office_revenue_share(t: Tables) -> DataFrame:
    """Each office's share of total credited revenue (null when nothing sold)."""
    sales = _office_sales(t).select("officeCode", "rev")
    per_office = (t.offices.select("officeCode").join(sales, "officeCode", "left")
                  .withColumn("rev", F.coalesce("rev", F.lit(0).cast("decimal(38,2)"))))
    # The grand total is one row: a proven size bound for the broadcast.
    total = F.broadcast(per_office.agg(F.sum("rev").alias("_total")))
    return per_office.crossJoin(total).select(
        "officeCode", to_double("rev").alias("total_revenue"),
        safe_ratio(F.col("rev"), F.col("_total"), None).alias("revenue_share"))


# ------------------------------------------------------------------- reps ---

def _rep_revenue(t: Tables) -> DataFrame:
    """Exact revenue per rep employeeNumber (all statuses)."""
    per_order = order_revenue(t)
    per_customer = (t.order_headers.select("orderNumber", "customerNumber")
                    .join(per_order, "orderNumber")
                    .groupBy("customerNumber").agg(F.sum("rev").alias("rev")))
    return (t.customers.select("customerNumber", "salesRepEmployeeNumber")
            .filter(F.col("salesRepEmployeeNumber").isNotNull())
            .join(per_customer, "customerNumber")
            .groupBy(F.col("salesRepEmployeeNumber").alias("employeeNumber"))
            .agg(F.sum("rev").alias("rev")))


def rep_vs_office_average(t: Tables) -> DataFrame:
    """Each employee's revenue, the mean over the office's employees, and the
    difference. Every title counts, so managers' zeros lower the mean."""
    emps = (t.employees.select("employeeNumber", "officeCode", full_name().alias("sales_rep"))
            .join(_offices(t, F.col("city").alias("office_city")), "officeCode"))
    per_emp = (emps.join(_rep_revenue(t), "employeeNumber", "left")
               .withColumn("rev", F.coalesce("rev", F.lit(0).cast("decimal(38,2)"))))
    # One row per office: bounded by the fixed office table.
    office_avg = F.broadcast(per_emp.groupBy("officeCode").agg(
        F.sum("rev").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    out = per_emp.join(office_avg, "officeCode")
    avg = to_double(F.col("_sum")) / F.col("_n")
    return out.select(
        "office_city", "employeeNumber", "sales_rep",
        to_double("rev").alias("rep_revenue"),
        avg.alias("office_avg_revenue"),
        (to_double("rev") - avg).alias("delta"))


def search_rep_comparison(t: Tables, city: str | None = None,
                          term: str | None = None) -> DataFrame:
    """Rows of ``rep_vs_office_average`` narrowed after the averages are taken:
    exact office city, and a literal lower-cased substring of city or name."""
    out = rep_vs_office_average(t)
    if city:
        out = out.filter(F.col("office_city") == F.lit(city))
    if term:
        needle = F.lit(term.lower())
        out = out.filter(F.lower("office_city").contains(needle)
                         | F.lower("sales_rep").contains(needle))
    return out


def order_line_revenue(t: Tables) -> DataFrame:
    """Per (order, product line) over lines with a known product: exact revenue,
    units and line count. Runs inside the lines' orderNumber partitioning when
    the product table is small enough to broadcast."""
    products = t.products.select("productCode", "productLine")
    return (revenue_lines(t).join(products, "productCode")
            .groupBy("orderNumber", "productLine")
            .agg(F.sum("rev").alias("rev"), F.sum("quantityOrdered").alias("units"),
                 F.count(F.lit(1)).alias("n_lines")))


def rep_line_revenue(t: Tables) -> DataFrame:
    """Revenue per sales rep (title exactly 'Sales Rep') and product line."""
    per_customer_line = (order_line_revenue(t)
                         .join(t.order_headers.select("orderNumber", "customerNumber"),
                               "orderNumber")
                         .groupBy("customerNumber", "productLine")
                         .agg(F.sum("rev").alias("rev")))
    reps = t.employees.filter(is_rep()).select(
        F.col("employeeNumber").alias("salesRepEmployeeNumber"), "firstName", "lastName")
    return (t.customers.select("customerNumber", "salesRepEmployeeNumber")
            .join(reps, "salesRepEmployeeNumber")
            .join(per_customer_line, "customerNumber")
            .groupBy("salesRepEmployeeNumber", "firstName", "lastName", "productLine")
            .agg(F.sum("rev").alias("rev"))
            .select(F.col("salesRepEmployeeNumber").alias("employeeNumber"),
                    "firstName", "lastName", "productLine",
                    to_double("rev").alias("revenue")))


def unproductive_reps(t: Tables) -> DataFrame:
    """Sales reps none of whose customers has any order (empty orders count)."""
    reps = t.employees.filter(is_rep()).select(
        "employeeNumber", "firstName", "lastName", "email", "jobTitle")
    assigned = (t.customers.filter(F.col("salesRepEmployeeNumber").isNotNull())
                .groupBy(F.col("salesRepEmployeeNumber").alias("employeeNumber"))
                .agg(F.count(F.lit(1)).alias("customer_count")))
    buyers = t.order_headers.select("customerNumber").distinct()
    productive = (t.customers.join(buyers, "customerNumber", "left_semi")
                  .select(F.col("salesRepEmployeeNumber").alias("employeeNumber"))
                  .filter(F.col("employeeNumber").isNotNull()).distinct())
    return (reps.join(productive, "employeeNumber", "left_anti")
            .join(assigned, "employeeNumber", "left")
            .select("employeeNumber", "firstName", "lastName", "email", "jobTitle",
                    F.coalesce("customer_count", F.lit(0)).cast("long").alias("customer_count"),
                    F.lit(0).cast("long").alias("order_count")))


# ---------------------------------------------------- office × product line ---

def _category_average(t: Tables) -> DataFrame:
    """Per product line: exact revenue sum and number of orders touching it."""
    return order_line_revenue(t).groupBy("productLine").agg(
        F.sum("rev").alias("_cat_rev"), F.count(F.lit(1)).alias("_cat_orders"))


def category_order_average(t: Tables) -> DataFrame:
    """Per product line, the mean over orders of that order's revenue in the line."""
    return _category_average(t).select(
        "productLine",
        (to_double("_cat_rev") / F.col("_cat_orders")).alias("global_category_avg"))


def _office_line_sales(t: Tables) -> DataFrame:
    """Per (officeCode, productLine): distinct orders and exact revenue.

    An order counts once in each line it touches, so per-order rows are
    aggregated first and then simply counted.
    """
    per_order_line = order_line_revenue(t)
    orders = t.order_headers.select("orderNumber", "customerNumber")
    cust = credited_customers(t).select("customerNumber", "officeCode")
    return (per_order_line.join(orders, "orderNumber")
            .join(cust, "customerNumber")
            .groupBy("officeCode", "productLine")
            .agg(F.count(F.lit(1)).alias("order_count"), F.sum("rev").alias("rev")))


def office_category_analysis(t: Tables, office: str | None = None,
                             category: str | None = None) -> DataFrame:
    """Orders and revenue per office and product line, beside the line's global
    order average (which ignores the office filter and counts every order)."""
    sales = _office_line_sales(t)
    out = (sales.join(_offices(t, "city", "territory"), "officeCode")
           .join(F.broadcast(category_order_average(t)), "productLine"))
    if office and office.strip() and office != "All":
        out = out.filter(F.col("city") == F.lit(office))
    if category and category.strip() and category != "All":
        out = out.filter(F.col("productLine") == F.lit(category))
    out = out.select(
        "officeCode", F.col("city").alias("Office"), F.col("territory").alias("Region"),
        F.col("productLine").alias("Category"), F.col("order_count").alias("Order_Count"),
        to_double("rev").alias("Total_Revenue"),
        F.col("global_category_avg").alias("Global_Category_Avg"), F.col("rev").alias("_rev"))
    return small_positions(out, ["Office", F.col("_rev").desc(), "officeCode", "Category"]) \
        .drop("_rev")


def office_category_count(t: Tables, office: str | None = None,
                          category: str | None = None, per_page: int = 10) -> DataFrame:
    """Groups the office category analysis has before paging, and its pages."""
    sales = _office_line_sales(t).join(_offices(t, "city"), "officeCode")
    if office and office.strip() and office != "All":
        sales = sales.filter(F.col("city") == F.lit(office))
    if category and category.strip() and category != "All":
        sales = sales.filter(F.col("productLine") == F.lit(category))
    n = F.count(F.lit(1))
    return sales.agg(n.cast("long").alias("group_count"),
                     F.ceil(n / F.lit(per_page)).cast("long").alias("page_count"))


def verdict(revenue: F.Column, orders: F.Column, average: F.Column) -> F.Column:
    """'No Activity' unless revenue > 0; 'Above Avg' when revenue per order beats
    the average; otherwise (ties included) 'Below Avg'."""
    return (F.when(~(revenue > 0) | revenue.isNull(), F.lit("No Activity"))
            .when(to_double(revenue) / orders > average, F.lit("Above Avg"))
            .otherwise(F.lit("Below Avg")))


def category_verdict(t: Tables) -> DataFrame:
    """Verdict per office and product line of the office category analysis."""
    sales = _office_line_sales(t).join(_offices(t), "officeCode")
    avg = F.broadcast(_category_average(t))
    out = sales.join(avg, "productLine")
    # Cross-multiplied: rev / orders > cat_rev / cat_orders, exactly.
    above = F.col("rev") * F.col("_cat_orders") > F.col("_cat_rev") * F.col("order_count")
    v = (F.when(~(F.col("rev") > 0), F.lit("No Activity"))
         .when(above, F.lit("Above Avg")).otherwise(F.lit("Below Avg")))
    return out.select("officeCode", F.col("productLine").alias("Category"), v.alias("verdict"))


# ------------------------------------------------------ office × product ---

def office_product_revenue(t: Tables, city: str | None = None, year: str | None = None,
                           product_line: str | None = None, top: int = 100) -> DataFrame:
    """Top (office city, product name, line) groups by revenue, beside the global
    mean line revenue.

    The chain office → employee → customer → order → line → product keeps every
    link even when the child side is missing; each missing child becomes a
    (city, null product) group with revenue 0 and null units. Rather than
    fanning the fact out from 40 offices, contributions are computed bottom-up
    and unioned: sold lines, orders without lines, customers without orders,
    employees without customers and offices without staff.
    """
    zero = F.lit(0).cast("decimal(38,2)")
    null_s = F.lit(None).cast("string")
    null_units = F.lit(None).cast("long")
    offices = t.offices.select("officeCode", F.col("city").alias("office_city"))
    emps = t.employees.select("employeeNumber", "officeCode").join(
        F.broadcast(offices), "officeCode")
    cust = t.customers.select("customerNumber", F.col("salesRepEmployeeNumber")
                              .alias("employeeNumber")).join(emps, "employeeNumber")
    orders = t.order_headers.select("orderNumber", "customerNumber", "orderDate")
    lines = revenue_lines(t).select("orderNumber", "productCode", "quantityOrdered", "rev")

    cust_orders = orders.join(cust.select("customerNumber", "office_city"), "customerNumber")
    year_ok = None
    if year is not None and str(year).isdigit():
        year_ok = F.year("orderDate") == F.lit(int(year))
        cust_orders = cust_orders.filter(year_ok)
    products = t.products.select("productCode", "productName", "productLine")
    sold = (lines.join(cust_orders.select("orderNumber", "office_city"), "orderNumber")
            .join(products, "productCode", "left")
            .groupBy("office_city", "productName", "productLine")
            .agg(F.sum("rev").alias("rev"),
                 F.sum("quantityOrdered").cast("long").alias("units")))
    empty_orders = (cust_orders.join(lines.select("orderNumber"), "orderNumber", "left_anti")
                    .select("office_city"))
    idle_customers = (cust.join(orders.select("customerNumber"), "customerNumber", "left_anti")
                      .select("office_city"))
    idle_employees = (emps.join(t.customers.select(
        F.col("salesRepEmployeeNumber").alias("employeeNumber")), "employeeNumber",
        "left_anti").select("office_city"))
    idle_offices = (offices.join(t.employees.select("officeCode"), "officeCode", "left_anti")
                    .select("office_city"))
    gaps = (empty_orders.unionByName(idle_customers).unionByName(idle_employees)
            .unionByName(idle_offices).distinct()
            .select("office_city", null_s.alias("productName"), null_s.alias("productLine"),
                    zero.alias("rev"), null_units.alias("units")))
    groups = (sold.unionByName(gaps)
              .groupBy("office_city", "productName", "productLine")
              .agg(F.coalesce(F.sum("rev"), zero).alias("rev"),
                   F.sum("units").cast("long").alias("total_units")))
    if city:
        groups = groups.filter(F.lower("office_city").contains(city.lower()))
    if product_line:
        groups = groups.filter(F.col("productLine") == F.lit(product_line))
    # Mean line revenue over every distinct line, whatever the filters: one row.
    mean = F.broadcast(revenue_lines(t).agg(
        (to_double(F.sum("rev")) / F.count(F.lit(1))).alias("global_avg_revenue")))
    order = [F.col("rev").desc(), F.col("office_city"), F.col("productName"),
             F.col("productLine")]
    best = groups.orderBy(*order).limit(top).crossJoin(mean)
    best = best.select("office_city", "productName", "productLine",
                       to_double("rev").alias("total_revenue"), "total_units",
                       "global_avg_revenue", "rev")
    return small_positions(best, order).drop("rev")


# ----------------------------------------------------- product lines ---

def product_line_profitability(t: Tables, status: str = "Shipped",
                               start: str = "2004-01-01", end: str = "2005-01-01") -> DataFrame:
    """Units, revenue, estimated cost and margin, products and customers per
    product line for orders of one status with orderDate in [start, end).

    The date range is a plain comparison, so it is pushed into the Parquet scan.
    """
    orders = (t.order_headers
              .filter((F.col("orderDate") >= F.lit(start).cast("date"))
                      & (F.col("orderDate") < F.lit(end).cast("date")))
              .filter(F.lower(F.rtrim("status")) == F.lit(status.rstrip(" ").lower()))
              .select("orderNumber", "customerNumber"))
    products = t.products.select("productCode", "productLine", "buyPrice")
    lines = (revenue_lines(t).join(orders, "orderNumber").join(products, "productCode")
             .withColumn("cost", F.col("quantityOrdered").cast("decimal(10,0)")
                         * F.col("buyPrice").cast("decimal(12,2)")))
    per_line = lines.groupBy("productLine").agg(
        F.count_distinct("productCode").alias("numProducts"),
        F.sum("quantityOrdered").cast("long").alias("unitsSold"),
        F.sum("rev").alias("rev"), F.sum("cost").alias("cost"),
        F.count_distinct("customerNumber").alias("distinctCustomers"))
    zero = F.lit(0).cast("decimal(38,2)")
    out = (t.productlines.select("productLine").join(per_line, "productLine", "left")
           .select("productLine",
                   F.coalesce("numProducts", F.lit(0)).cast("long").alias("numProducts"),
                   F.coalesce("unitsSold", F.lit(0)).cast("long").alias("unitsSold"),
                   F.coalesce("rev", zero).alias("rev"),
                   F.coalesce("cost", zero).alias("cost"),
                   F.coalesce("distinctCustomers", F.lit(0)).cast("long")
                   .alias("distinctCustomers")))
    profit = F.col("rev") - F.col("cost")
    out = out.select(
        "productLine", "numProducts", "unitsSold",
        to_double("rev").alias("revenue"), to_double("cost").alias("estCOGS"),
        to_double(profit).alias("estGrossProfit"),
        safe_ratio(profit, F.col("rev")).alias("estGrossMargin"),
        "distinctCustomers", "rev")
    return small_positions(out, [F.col("rev").desc(), "productLine"]).drop("rev")


def page_counts(t: Tables) -> DataFrame:
    """Rows and pages of the three listings that are shown in pages.

    The catalog and the office analysis have 10 rows a page, an order history 7;
    it is that of the customer with the most orders (the lowest number of equals).
    Only the catalog shows a page when it is empty.
    """
    orders = t.order_headers.groupBy("customerNumber").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "customerNumber").limit(1)
    counts = [("catalog", t.products.agg(F.count("*").alias("n")), 10, 1),
              ("orders", orders.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n")), 7, 0),
              ("office_analysis", office_category_analysis(t).agg(F.count("*").alias("n")), 10, 0)]
    rows = [n.select(F.lit(listing).alias("listing"), F.col("n").alias("row_count"), F.lit(size).alias("page_size"),
                     F.greatest(F.ceil(F.col("n") / size), F.lit(least)).cast("int").alias("page_count"))
            for listing, n, size, least in counts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
