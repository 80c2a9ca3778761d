-- Dangling non-null references per declared foreign key.
SELECT 'employees' AS child_table, 'officeCode' AS child_column, 'offices' AS parent_table, count(*) AS orphan_rows FROM employees x WHERE x.officeCode IS NOT NULL AND x.officeCode NOT IN (SELECT officeCode FROM offices WHERE officeCode IS NOT NULL)
UNION ALL SELECT 'employees', 'reportsTo', 'employees', count(*) FROM employees x WHERE x.reportsTo IS NOT NULL AND x.reportsTo NOT IN (SELECT employeeNumber FROM employees WHERE employeeNumber IS NOT NULL)
UNION ALL SELECT 'customers', 'salesRepEmployeeNumber', 'employees', count(*) FROM customers x WHERE x.salesRepEmployeeNumber IS NOT NULL AND x.salesRepEmployeeNumber NOT IN (SELECT employeeNumber FROM employees WHERE employeeNumber IS NOT NULL)
UNION ALL SELECT 'customers', 'locationID', 'locations', count(*) FROM customers x WHERE x.locationID IS NOT NULL AND x.locationID NOT IN (SELECT locationID FROM locations WHERE locationID IS NOT NULL)
UNION ALL SELECT 'products', 'productLine', 'productlines', count(*) FROM products x WHERE x.productLine IS NOT NULL AND x.productLine NOT IN (SELECT productLine FROM productlines WHERE productLine IS NOT NULL)
UNION ALL SELECT 'order_headers', 'customerNumber', 'customers', count(*) FROM order_headers x WHERE x.customerNumber IS NOT NULL AND x.customerNumber NOT IN (SELECT customerNumber FROM customers WHERE customerNumber IS NOT NULL)
UNION ALL SELECT 'orderdetails', 'orderNumber', 'order_headers', count(*) FROM orderdetails x WHERE x.orderNumber IS NOT NULL AND x.orderNumber NOT IN (SELECT orderNumber FROM order_headers WHERE orderNumber IS NOT NULL)
UNION ALL SELECT 'orderdetails', 'productCode', 'products', count(*) FROM orderdetails x WHERE x.productCode IS NOT NULL AND x.productCode NOT IN (SELECT productCode FROM products WHERE productCode IS NOT NULL)
UNION ALL SELECT 'payments', 'customerNumber', 'customers', count(*) FROM payments x WHERE x.customerNumber IS NOT NULL AND x.customerNumber NOT IN (SELECT customerNumber FROM customers WHERE customerNumber IS NOT NULL)
UNION ALL SELECT 'employee_reports', 'employeeNumber', 'employees', count(*) FROM employee_reports x WHERE x.employeeNumber IS NOT NULL AND x.employeeNumber NOT IN (SELECT employeeNumber FROM employees WHERE employeeNumber IS NOT NULL)
