-- Orders, units and revenue by month with all subtotals, beside the year before.
WITH sold AS (
  SELECT date_trunc('month', h.orderDate)::DATE AS month, f.territory, p.productLine, l.orderNumber,
         l.quantityOrdered AS units, l.quantityOrdered * l.priceEach AS revenue
  FROM (SELECT DISTINCT * FROM orderdetails) l
  JOIN order_headers h ON h.orderNumber = l.orderNumber
  JOIN customers c ON c.customerNumber = h.customerNumber
  JOIN employees e ON e.employeeNumber = c.salesRepEmployeeNumber
  JOIN offices f ON f.officeCode = e.officeCode
  JOIN products p ON p.productCode = l.productCode),
report AS (
  SELECT month, territory, productLine, count(DISTINCT orderNumber) AS order_count,
         sum(units)::BIGINT AS units, sum(revenue) AS revenue
  FROM sold
  GROUP BY GROUPING SETS ((month, territory, productLine), (month, territory), (month, productLine), (month)))
SELECT r.*, b.revenue AS revenue_year_before
FROM report r LEFT JOIN report b
  ON b.month = r.month - INTERVAL 1 YEAR AND b.territory IS NOT DISTINCT FROM r.territory
  AND b.productLine IS NOT DISTINCT FROM r.productLine
