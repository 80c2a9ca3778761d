-- Stock flags and the selling price (MSRP, else buy price, else 0; zero counts as missing).
SELECT productCode, quantityInStock < 100 AS low_stock, quantityInStock > 0 AS in_stock,
       COALESCE(NULLIF(MSRP, 0), NULLIF(buyPrice, 0), 0) AS selling_price
FROM products
