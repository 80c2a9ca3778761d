"""A plain replay of back-office posts, one after another, over rows in memory."""

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal

STATUSES = {"In Process", "On Hold", "Shipped", "Resolved", "Cancelled", "Disputed"}
CENT = Decimal("0.01")


def fold(x):
    return x.rstrip(" ").lower()


def number(text):
    return Decimal(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text) else None


def cents(text):
    value = number(text)
    value = None if value is None else value.quantize(CENT, ROUND_HALF_UP)
    return value if value is not None and abs(value) < 10**8 else None


class Replay:
    def __init__(self, tables):
        """``tables`` maps names to lists of rows as dicts."""
        by = lambda name, key: {r[key]: dict(r) for r in tables[name]}
        self.lines_known = {fold(r["productLine"]): r["productLine"] for r in tables["productlines"]}
        self.offices, self.employees, self.products = by("offices", "officeCode"), by("employees", "employeeNumber"), by("products", "productCode")
        self.customers, self.orders, self.lines = by("customers", "customerNumber"), by("order_headers", "orderNumber"), by("orderdetails", "orderDetailsNumber")
        self.payments, self.notes = by("payments", "checkNumber"), by("employee_reports", "reportId")
        self.carts, self.events = {}, sorted({tuple(r[c] for c in ("event_ts", "event_id", "customerNumber", "productCode", "op", "quantity")) for r in tables["cart_events"]},
                                             key=lambda e: e[:2])
        self.at = 0

    def run(self, posts):
        out = {}
        for p in sorted(posts, key=lambda p: (p["posted_at"], p["post_id"])):
            self.shop(p["posted_at"])
            self.raw = {}
            for f in p["fields"]:
                self.raw.setdefault(f["name"], f["value"] or "")
            target = p["target"] or ""
            self.num = int(target) if re.fullmatch("[0-9]+", target) else None
            self.p, self.target, self.key = p, target, None
            rule = getattr(self, p["form"], None)
            applied = bool(rule and rule(lambda name: self.raw.get(name, "").strip()))
            out[p["post_id"]] = (p["form"], applied, str(self.key) if applied and self.key is not None else None)
        return out

    def shop(self, until):
        while self.at < len(self.events) and self.events[self.at][0] <= until:
            _, _, who, code, op, text = self.events[self.at]
            self.at += 1
            cart = self.carts.setdefault(who, {})
            try:
                quantity = 1 if text is None else int(text)
            except ValueError:
                quantity = 1
            product = self.products.get(code)
            if op == "clear":
                cart.clear()
            elif op == "add" and product and 0 < quantity <= product["quantityInStock"]:
                cart.setdefault(code, [product["productName"], product["MSRP"] or product["buyPrice"] or 0, 0])[2] += quantity
            elif op == "set" and code in cart:
                cart[code][2] = max(1, quantity)
            elif op == "remove":
                cart.pop(code, None)

    def product_values(self, f, edit):
        limits = {"productCode": 15, "productName": 70, "productLine": 50, "productScale": 10, "productVendor": 50, "productDescription": 10**9}
        texts = {c: f(c) for c in limits if not (edit and c == "productCode")}
        buy, msrp, stock = number(f("buyPrice")), number(f("MSRP")), f("quantityInStock")
        if any(not x or len(x) > limits[c] for c, x in texts.items()) or not buy or not msrp or not 0 < buy <= msrp or fold(f("productLine")) not in self.lines_known:
            return None
        if not re.fullmatch(r"\+?[0-9]+|-0+", stock) or int(stock) > 32767:
            return None
        return texts | {"productLine": self.lines_known[fold(f("productLine"))], "quantityInStock": int(stock), "buyPrice": float(buy), "MSRP": float(msrp)}

    def product_create(self, f):
        row = self.product_values(f, False)
        if row and fold(row["productCode"]) not in map(fold, self.products):
            self.key = row["productCode"]
            self.products[self.key] = row
            return True

    def product_edit(self, f):
        row = self.product_values(f, True)
        if row and self.target in self.products:
            self.products[self.target].update(row)
            return True

    def product_delete(self, f):
        if self.products.pop(self.target, None):
            self.lines = {k: x for k, x in self.lines.items() if x["productCode"] != self.target}
            return True

    def office_add(self, f):
        names = ["officeCode", "city", "phone", "addressLine1", "country", "postalCode", "territory"]
        if all(map(f, names)) and f("officeCode") not in self.offices:
            self.key = f("officeCode")
            self.offices[self.key] = {c: f(c) for c in names} | {c: f(c) or None for c in ("addressLine2", "state")}
            return True

    def office_edit(self, f):
        names = ["phone", "addressLine1", "postalCode", "territory"]
        if all(map(f, names)) and self.target in self.offices:
            self.offices[self.target].update({c: f(c) for c in names} | {c: f(c) or None for c in ("addressLine2", "state")})
            return True

    def office_delete(self, f):
        return not any(e["officeCode"] == self.target for e in self.employees.values()) and self.offices.pop(self.target, None)

    def employee_hire(self, f):
        names = ["firstName", "lastName", "extension", "email", "officeCode"]
        boss = self.employees.get(self.p["employeeNumber"])
        if boss and re.search("Manager|President|VP", boss["jobTitle"]) and all(self.raw.get(c) for c in names):
            self.key = max(self.employees, default=1000) + 1
            self.employees[self.key] = {c: self.raw[c] for c in names} | {"employeeNumber": self.key, "jobTitle": "Sales Rep", "reportsTo": boss["employeeNumber"]}
            return True

    def employee_email(self, f):
        if self.num in self.employees and self.raw.get("email"):
            self.employees[self.num]["email"] = self.raw["email"]
            return True

    def report_note(self, f):
        if self.p["employeeNumber"] in self.employees and self.raw.get("reportContent"):
            self.key = max(self.notes, default=0) + 1
            self.notes[self.key] = {"reportId": self.key, "employeeNumber": self.p["employeeNumber"], "reportContent": self.raw["reportContent"], "reportDate": self.p["posted_at"]}
            return True

    def rep_offboard(self, f):
        rep = self.employees.get(self.num)
        if rep and rep["jobTitle"] == "Sales Rep":
            others = [n for n, e in self.employees.items() if e["jobTitle"] == "Sales Rep" and e["officeCode"] == rep["officeCode"] and n != self.num]
            if others:
                del self.employees[self.num]
                self.notes = {k: x for k, x in self.notes.items() if x["employeeNumber"] != self.num}
                for c in self.customers.values():
                    c["salesRepEmployeeNumber"] = min(others) if c["salesRepEmployeeNumber"] == self.num else c["salesRepEmployeeNumber"]
                for e in self.employees.values():
                    e["reportsTo"] = None if e["reportsTo"] == self.num else e["reportsTo"]
                return True

    def contact(self, f, who):
        names = ["contactFirstName", "contactLastName", "phone", "addressLine1", "city", "country"] + ["customerName"] * (who is None)
        fits = all(f(c) and (c == "phone" or len(f(c)) <= 50) for c in names) and min(len(f("contactFirstName")), len(f("contactLastName"))) > 1
        if fits and re.fullmatch(r"[0-9+\-\s]{6,20}", f("phone")) and not any(c["phone"] == f("phone") for n, c in self.customers.items() if n != who):
            return {c: f(c) for c in ("contactFirstName", "contactLastName", "phone", "addressLine1")}

    def customer_signup(self, f):
        row = self.contact(f, None)
        if row:
            self.key = max(self.customers, default=0) + 1
            self.customers[self.key] = row | {"customerNumber": self.key, "customerName": f("customerName"), "salesRepEmployeeNumber": None}
            return True

    def customer_profile(self, f):
        who = self.p["customerNumber"]
        row = who in self.customers and self.contact(f, who)
        if row:
            self.customers[who].update(row)
            return True

    def customer_erase(self, f):
        if self.num not in self.customers:
            return False
        orders = {n for n, o in self.orders.items() if o["customerNumber"] == self.num}
        owed = sum(x["quantityOrdered"] * Decimal(str(x["priceEach"])) for x in self.lines.values() if x["orderNumber"] in orders and fold(self.orders[x["orderNumber"]]["status"]) == "shipped")
        if owed - sum(x["amount"] for x in self.payments.values() if x["customerNumber"] == self.num) > 0:
            return False
        del self.customers[self.num]
        self.carts.pop(self.num, None)
        self.payments = {k: x for k, x in self.payments.items() if x["customerNumber"] != self.num}
        self.lines = {k: x for k, x in self.lines.items() if x["orderNumber"] not in orders}
        self.orders = {k: x for k, x in self.orders.items() if k not in orders}
        return True

    def taken(self, check, but=None):
        return fold(check) in (fold(k) for k in self.payments if k != but)

    def payment_create(self, f):
        check, amount = f("checkNumber"), cents(f("amount"))
        if self.p["customerNumber"] in self.customers and len(check) > 4 and amount is not None and number(f("amount")) > 0 and not self.taken(check):
            self.key = check
            self.payments[check] = {"customerNumber": self.p["customerNumber"], "checkNumber": check, "amount": amount, "paymentDate": self.p["posted_at"].date()}
            return True

    def payment_edit(self, f):
        old, new, amount = f("oldCheckNumber"), f("checkNumber"), cents(f("amount"))
        paid = self.payments.get(old)
        if paid and self.num is not None and paid["customerNumber"] == self.num and new and amount is not None and (new == old or not self.taken(new, old)):
            del self.payments[old]
            self.payments[new] = paid | {"checkNumber": new, "amount": amount}
            return True

    def payment_delete(self, f):
        paid = self.payments.get(f("checkNumber"))
        return paid and paid["customerNumber"] == self.num and self.payments.pop(f("checkNumber"))

    def order_status(self, f):
        if self.num in self.orders and f("status") in STATUSES:
            self.orders[self.num]["status"] = f("status")
            return True

    def order_comment(self, f):
        if self.num in self.orders:
            self.orders[self.num]["comments"] = f("comments")
            return True

    def order_cancel(self, f):
        order, who = self.orders.get(self.num), self.p["customerNumber"]
        if order and (who is None or (order["customerNumber"], order["status"]) == (who, "In Process")):
            order["status"] = "Cancelled"
            return True

    def order_purge(self, f):
        if self.num in self.orders and self.orders[self.num]["status"] == "Cancelled":
            del self.orders[self.num]
            self.lines = {k: x for k, x in self.lines.items() if x["orderNumber"] != self.num}
            return True

    def open_line(self):
        line = self.lines.get(self.num)
        return line if line and self.orders.get(line["orderNumber"], {}).get("status") == "In Process" else None

    def line_quantity(self, f):
        line, text = self.open_line(), f("quantity")
        quantity = int(text) if re.fullmatch("[+-]?[0-9]+", text) else 1
        if line and 0 < quantity < 2**31:
            line["quantityOrdered"] = quantity
            return True

    def line_delete(self, f):
        line, who = self.open_line(), self.p["customerNumber"]
        if line and who in (None, self.orders[line["orderNumber"]]["customerNumber"]):
            del self.lines[self.num]
            if not any(x["orderNumber"] == line["orderNumber"] for x in self.lines.values()):
                self.orders[line["orderNumber"]].update(status="Cancelled", comments="Auto-cancelled: All items removed.")
            return True

    def cart_checkout(self, f):
        who = self.p["customerNumber"]
        cart = self.carts.get(who)
        if not cart or who not in self.customers or any(c not in self.products for c in cart):
            return False
        self.key, first, day = max(self.orders, default=0) + 1, max(self.lines, default=0) + 1, self.p["posted_at"].date()
        self.orders[self.key] = {"orderNumber": self.key, "orderDate": day, "requiredDate": day + datetime.timedelta(7), "shippedDate": None, "status": "In Process",
                                 "comments": f("comment") or "Web Order", "customerNumber": who}
        for k, (code, (_, price, quantity)) in enumerate(sorted(cart.items())):
            self.lines[first + k] = {"orderDetailsNumber": first + k, "orderNumber": self.key, "productCode": code, "quantityOrdered": quantity, "priceEach": price, "orderLineNumber": k + 1}
        cart.clear()
        return True
