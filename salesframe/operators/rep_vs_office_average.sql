-- Each employee's credited revenue beside the mean over the office's employees.
WITH lines AS (SELECT DISTINCT * FROM orderdetails),
rev AS (SELECT e.employeeNumber, e.officeCode, e.firstName || ' ' || e.lastName AS sales_rep,
               COALESCE((SELECT sum(l.quantityOrdered * l.priceEach) FROM customers c
                         JOIN order_headers h ON h.customerNumber = c.customerNumber
                         JOIN lines l ON l.orderNumber = h.orderNumber
                         WHERE c.salesRepEmployeeNumber = e.employeeNumber), 0) AS rep_revenue
        FROM employees e)
SELECT o.city AS office_city, r.employeeNumber, r.sales_rep, r.rep_revenue,
       avg(r.rep_revenue) OVER (PARTITION BY r.officeCode) AS office_avg_revenue,
       r.rep_revenue - avg(r.rep_revenue) OVER (PARTITION BY r.officeCode) AS delta
FROM rev r JOIN offices o ON o.officeCode = r.officeCode
