-- Shipped revenue, payments and balance per customer, each side summed on its own.
WITH lines AS (SELECT DISTINCT * FROM orderdetails),
shipped AS (SELECT h.customerNumber, sum(l.quantityOrdered * l.priceEach) AS rev
            FROM order_headers h JOIN lines l ON l.orderNumber = h.orderNumber
            WHERE lower(rtrim(h.status)) = 'shipped' GROUP BY h.customerNumber),
paid AS (SELECT customerNumber, sum(amount) AS amt FROM payments GROUP BY customerNumber)
SELECT c.customerNumber, COALESCE(s.rev, 0) AS total_orders,
       COALESCE(p.amt, 0) AS total_payments,
       COALESCE(s.rev, 0) - COALESCE(p.amt, 0) AS balance
FROM customers c LEFT JOIN shipped s USING (customerNumber) LEFT JOIN paid p USING (customerNumber)
