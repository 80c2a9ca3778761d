-- Every customer's orders numbered newest first by (orderDate, orderNumber).
SELECT customerNumber, orderNumber, orderDate, status,
       CAST(row_number() OVER (PARTITION BY customerNumber ORDER BY orderDate DESC, orderNumber DESC) AS INTEGER) AS position
FROM order_headers
