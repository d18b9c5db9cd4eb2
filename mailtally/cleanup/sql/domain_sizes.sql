-- The valid rows and the addresses of each domain, dated or not.
SELECT domain, count(*) AS valid_rows, count(DISTINCT address) AS addresses
FROM ${valid_contact_rows}
GROUP BY domain
