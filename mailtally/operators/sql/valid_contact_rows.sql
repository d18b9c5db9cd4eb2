-- The contacts that have an address, dated or not.
SELECT * FROM ${contact_rows} WHERE address IS NOT NULL
