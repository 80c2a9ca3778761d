-- 'Sales Rep' employees none of whose customers has an order.
SELECT e.employeeNumber, e.firstName, e.lastName, e.email, e.jobTitle,
       (SELECT count(*) FROM customers c WHERE c.salesRepEmployeeNumber = e.employeeNumber) AS customer_count,
       CAST(0 AS BIGINT) AS order_count
FROM employees e
WHERE e.jobTitle = 'Sales Rep'
  AND (SELECT count(*) FROM order_headers h JOIN customers c ON c.customerNumber = h.customerNumber
       WHERE c.salesRepEmployeeNumber = e.employeeNumber) = 0
