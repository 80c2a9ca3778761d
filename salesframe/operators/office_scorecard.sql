-- Per office: staff, credited customers, their orders and revenue, leader and mean ticket.
WITH lines AS (SELECT DISTINCT * FROM orderdetails),
cust AS (SELECT c.customerNumber, e.officeCode FROM customers c
         JOIN employees e ON e.employeeNumber = c.salesRepEmployeeNumber),
ord AS (SELECT h.orderNumber, cu.officeCode,
               (SELECT sum(l.quantityOrdered * l.priceEach) FROM lines l WHERE l.orderNumber = h.orderNumber) AS rev
        FROM order_headers h JOIN cust cu ON cu.customerNumber = h.customerNumber),
leader AS (SELECT o.officeCode,
       COALESCE((SELECT e.firstName || ' ' || e.lastName FROM employees e
                 WHERE e.officeCode = o.officeCode
                   AND (lower(e.jobTitle) LIKE '%manager%' OR lower(e.jobTitle) LIKE '%president%'
                        OR lower(e.jobTitle) LIKE '%vp%')
                 ORDER BY e.employeeNumber LIMIT 1), 'Regional Lead') AS manager_name FROM offices o),
agg AS (
SELECT o.officeCode, o.city, o.country, o.territory,
       (SELECT count(*) FROM employees e WHERE e.officeCode = o.officeCode) AS active_employees,
       (SELECT count(*) FROM cust WHERE cust.officeCode = o.officeCode) AS customer_count,
       (SELECT count(*) FROM ord WHERE ord.officeCode = o.officeCode) AS total_orders,
       COALESCE((SELECT sum(rev) FROM ord WHERE ord.officeCode = o.officeCode), 0) AS total_revenue,
       l.manager_name
FROM offices o JOIN leader l USING (officeCode))
SELECT *, CASE WHEN total_orders = 0 THEN 0 ELSE total_revenue / total_orders END AS avg_ticket_size,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, officeCode) AS INTEGER) AS position
FROM agg
