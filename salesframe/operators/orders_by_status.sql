-- Orders whose status is 'On Hold' or 'Disputed', ignoring case and trailing spaces.
SELECT orderNumber, status, customerNumber FROM order_headers
WHERE lower(rtrim(status)) IN ('on hold', 'disputed')
