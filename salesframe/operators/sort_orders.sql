-- Every order with its total, numbered by order number descending.
WITH lines AS (SELECT DISTINCT * FROM orderdetails)
SELECT h.orderNumber,
       COALESCE((SELECT sum(l.quantityOrdered * l.priceEach) FROM lines l WHERE l.orderNumber = h.orderNumber), 0) AS totalAmount,
       CAST(row_number() OVER (ORDER BY h.orderNumber DESC) AS INTEGER) AS position
FROM order_headers h
