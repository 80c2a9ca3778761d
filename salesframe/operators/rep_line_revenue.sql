-- Revenue per 'Sales Rep' and product line over lines with a known product.
WITH lines AS (SELECT DISTINCT * FROM orderdetails)
SELECT e.employeeNumber, e.firstName, e.lastName, p.productLine,
       sum(l.quantityOrdered * l.priceEach) AS revenue
FROM employees e
JOIN customers c ON c.salesRepEmployeeNumber = e.employeeNumber
JOIN order_headers h ON h.customerNumber = c.customerNumber
JOIN lines l ON l.orderNumber = h.orderNumber
JOIN products p ON p.productCode = l.productCode
WHERE e.jobTitle = 'Sales Rep'
GROUP BY e.employeeNumber, e.firstName, e.lastName, p.productLine
