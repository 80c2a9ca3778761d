-- Customers with a known location.
SELECT c.customerNumber, c.customerName, l.city, l.state, l.postalCode, l.country
FROM customers c JOIN locations l ON l.locationID = c.locationID
