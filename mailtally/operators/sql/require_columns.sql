SELECT email, created_at FROM contacts
