-- Case- and space-sensitive role flags from the job title.
SELECT employeeNumber, jobTitle,
       jobTitle = 'Sales Rep' AS is_rep,
       (jobTitle LIKE '%Manager%' OR jobTitle LIKE '%President%' OR jobTitle LIKE '%VP%') AS is_manager,
       jobTitle = 'President' AS is_president
FROM employees
