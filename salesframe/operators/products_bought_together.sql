-- Pairs of products that share an order, with their lift over chance.
WITH items AS (SELECT DISTINCT l.orderNumber, l.productCode
               FROM orderdetails l JOIN products p ON p.productCode = l.productCode),
sold AS (SELECT productCode, count(*) AS n FROM items GROUP BY productCode),
pairs AS (SELECT a.productCode AS product_a, b.productCode AS product_b, count(*) AS orders_both
          FROM items a JOIN items b ON a.orderNumber = b.orderNumber AND a.productCode < b.productCode
          GROUP BY ALL)
SELECT product_a, product_b, orders_both, x.n AS orders_a, y.n AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT orderNumber) FROM items) / (x.n * y.n) AS lift
FROM pairs JOIN sold x ON x.productCode = product_a JOIN sold y ON y.productCode = product_b
