-- Shipped lines of 2004 per product line, zero-filled over every product line.
WITH lines AS (SELECT DISTINCT * FROM orderdetails),
q AS (SELECT p.productLine, l.productCode, l.quantityOrdered, l.priceEach, p.buyPrice, h.customerNumber
      FROM lines l JOIN order_headers h ON h.orderNumber = l.orderNumber
      JOIN products p ON p.productCode = l.productCode
      WHERE lower(rtrim(h.status)) = 'shipped' AND h.orderDate >= DATE '2004-01-01' AND h.orderDate < DATE '2005-01-01'),
agg AS (SELECT pl.productLine,
       count(DISTINCT q.productCode) AS numProducts,
       COALESCE(sum(q.quantityOrdered), 0) AS unitsSold,
       COALESCE(sum(q.quantityOrdered * q.priceEach), 0) AS revenue,
       COALESCE(sum(q.quantityOrdered * q.buyPrice), 0) AS estCOGS,
       count(DISTINCT q.customerNumber) AS distinctCustomers
FROM productlines pl LEFT JOIN q ON q.productLine = pl.productLine GROUP BY pl.productLine)
SELECT productLine, numProducts, unitsSold, revenue, estCOGS, revenue - estCOGS AS estGrossProfit,
       CASE WHEN revenue = 0 THEN 0 ELSE (revenue - estCOGS) / revenue END AS estGrossMargin,
       distinctCustomers,
       CAST(row_number() OVER (ORDER BY revenue DESC, productLine) AS INTEGER) AS position
FROM agg
