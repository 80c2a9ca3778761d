-- Per product line: mean over orders of the order's revenue in that line.
WITH lines AS (SELECT DISTINCT * FROM orderdetails),
per_order AS (SELECT p.productLine, l.orderNumber, sum(l.quantityOrdered * l.priceEach) AS rev
              FROM lines l JOIN products p ON p.productCode = l.productCode
              GROUP BY p.productLine, l.orderNumber)
SELECT productLine, avg(rev) AS global_category_avg FROM per_order GROUP BY productLine
