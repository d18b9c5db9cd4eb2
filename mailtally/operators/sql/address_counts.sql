-- The valid rows of each address, dated or not.
SELECT address AS email, count(*) AS occurrences FROM ${valid_contact_rows} GROUP BY address
