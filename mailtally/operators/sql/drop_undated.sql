SELECT * FROM contacts WHERE created_at IS NOT NULL
