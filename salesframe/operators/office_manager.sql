-- One leader per office: lowest employeeNumber whose title holds manager, president or vp (any case).
SELECT o.officeCode,
       COALESCE((SELECT e.firstName || ' ' || e.lastName FROM employees e
                 WHERE e.officeCode = o.officeCode
                   AND (lower(e.jobTitle) LIKE '%manager%' OR lower(e.jobTitle) LIKE '%president%'
                        OR lower(e.jobTitle) LIKE '%vp%')
                 ORDER BY e.employeeNumber LIMIT 1), 'Regional Lead') AS manager_name
FROM offices o
