-- Every customer with location if any, total paid and balance.
WITH lines AS (SELECT DISTINCT * FROM orderdetails),
shipped AS (SELECT h.customerNumber, sum(l.quantityOrdered * l.priceEach) AS rev
            FROM order_headers h JOIN lines l ON l.orderNumber = h.orderNumber
            WHERE lower(rtrim(h.status)) = 'shipped' GROUP BY h.customerNumber),
paid AS (SELECT customerNumber, sum(amount) AS amt FROM payments GROUP BY customerNumber)
SELECT c.customerNumber, c.customerName, loc.city, loc.country, c.salesRepEmployeeNumber,
       COALESCE(p.amt, 0) AS totalSpend, COALESCE(s.rev, 0) - COALESCE(p.amt, 0) AS balance
FROM customers c LEFT JOIN locations loc ON loc.locationID = c.locationID
LEFT JOIN shipped s ON s.customerNumber = c.customerNumber
LEFT JOIN paid p ON p.customerNumber = c.customerNumber
